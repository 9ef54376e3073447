"""DuckDB reference SQL for the queries in `imports`."""

from ebbtide.queries.definitions_sql import STATUSES

_PRIMARY_KEYS = {
    "plans": "plan_id",
    "accounts": "account_id",
    "subscriptions": "subscription_id",
}
_REQUIRED_COLUMNS = {
    "plans": ("plan_id", "plan_name", "billing_cycle"),
    "accounts": ("account_id", "company_name", "created_at"),
    "subscriptions": (
        "subscription_id",
        "account_id",
        "plan_id",
        "status",
        "started_at",
    ),
}
_ALLOWED_VALUES = {
    "plans": ("billing_cycle", "('monthly', 'annual')"),
    "subscriptions": ("status", STATUSES),
}
_AUDIT_ALLOWED_VALUES = {
    **_ALLOWED_VALUES,
    "accounts": ("tier", "('starter', 'growth', 'enterprise')"),
}
_PARENT_TABLES = ("accounts", "plans")

_union_all = "\nUNION ALL ".join

DUPLICATE_KEY_AUDIT = _union_all(
    f"""SELECT 'raw_{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count(DISTINCT r) AS distinct_rows
    FROM raw_{table} r WHERE {key} IS NOT NULL GROUP BY {key} HAVING row_count > 1"""
    for table, key in _PRIMARY_KEYS.items()
)

MISSING_VALUE_AUDIT = f"""
SELECT *, concat_ws(',', {", ".join(f"if({column} IS NULL, '{column}', NULL)" for column in _REQUIRED_COLUMNS["subscriptions"])})
    AS missing_columns
FROM raw_subscriptions WHERE missing_columns <> ''"""

ACCEPTED_VALUES_AUDIT = _union_all(
    f"""SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
    FROM raw_{table} WHERE {column} NOT IN {values} GROUP BY {column}"""
    for table, (column, values) in _AUDIT_ALLOWED_VALUES.items()
)

DANGLING_REFERENCE_AUDIT = _union_all(
    f"""SELECT '{_PRIMARY_KEYS[parent]}' AS column_name, {_PRIMARY_KEYS[parent]} AS missing_id, count(*) AS row_count,
        missing_id IN (SELECT {_PRIMARY_KEYS[parent]} FROM {parent}) AS in_billing
    FROM raw_subscriptions ANTI JOIN raw_{parent} USING ({_PRIMARY_KEYS[parent]})
    WHERE missing_id IS NOT NULL GROUP BY missing_id"""
    for parent in _PARENT_TABLES
)

_CONSTRAINT_RULES = [
    *(
        (table, column, "not_null", f"{column} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        (
            table,
            key,
            "unique",
            f"{key} IN (SELECT {key} FROM raw_{table} GROUP BY {key} HAVING count(*) > 1)",
        )
        for table, key in _PRIMARY_KEYS.items()
    ),
    *(
        (table, column, "allowed_values", f"{column} NOT IN {values}")
        for table, (column, values) in _ALLOWED_VALUES.items()
    ),
    *(
        (
            "subscriptions",
            _PRIMARY_KEYS[parent],
            "reference",
            f"{_PRIMARY_KEYS[parent]} IS NOT NULL "
            f"AND NOT EXISTS (FROM raw_{parent} p WHERE p.{_PRIMARY_KEYS[parent]} = r.{_PRIMARY_KEYS[parent]})",
        )
        for parent in _PARENT_TABLES
    ),
]

CONSTRAINT_AUDIT = _union_all(
    f"""SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS checked_rows,
        count(*) FILTER (broken) AS violating_rows, if(violating_rows = 0, 'PASS', 'FAIL') AS result
    FROM (SELECT {violation_condition} AS broken FROM raw_{table} r)"""
    for table, column, rule, violation_condition in _CONSTRAINT_RULES
)


def build_load_ctes(appending: bool = False) -> str:
    """Build CTEs for each imported row's validation outcome (`judged_*`) and the accepted rows (`loaded_*`)."""
    return ",".join(_build_table_load_ctes(table, appending) for table in _PRIMARY_KEYS)


def _build_table_load_ctes(table: str, appending: bool) -> str:
    key = _PRIMARY_KEYS[table]
    reject_rules = {
        "missing_value": " OR ".join(
            f"{column} IS NULL" for column in _REQUIRED_COLUMNS[table]
        )
    }
    if table in _ALLOWED_VALUES:
        reject_rules["bad_value"] = "{} NOT IN {}".format(*_ALLOWED_VALUES[table])
    for parent in _PARENT_TABLES if table == "subscriptions" else ():
        parent_keys_sql = _union_all(
            f"SELECT {_PRIMARY_KEYS[parent]} FROM {name}"
            for name in [f"loaded_{parent}", *[parent] * appending]
        )
        reject_rules[f"unknown_{parent[:-1]}"] = (
            f"{_PRIMARY_KEYS[parent]} NOT IN ({parent_keys_sql})"
        )
    if appending:
        reject_rules["existing_key"] = f"{key} IN (SELECT {key} FROM {table})"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in reject_rules.items()
    )
    return f"""
judged_{table} AS (
    SELECT r, CASE WHEN refusal IS NOT NULL THEN refusal
        WHEN count(*) OVER (PARTITION BY refusal, r.{key}) > count(*) OVER (PARTITION BY r) THEN 'key_conflict'
        WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeat' ELSE 'loaded' END AS outcome
    FROM (SELECT r, CASE {when_clauses} END AS refusal FROM raw_{table} r)
),
loaded_{table} AS (SELECT unnest(r) FROM judged_{table} WHERE outcome = 'loaded')"""


BILLING_TABLES_LOAD = f"WITH {build_load_ctes()}\n" + _union_all(
    f"SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM judged_{table} GROUP BY outcome"
    for table in _PRIMARY_KEYS
)

BILLING_TABLES_APPEND = (
    f"WITH {build_load_ctes(appending=True)} SELECT * FROM loaded_subscriptions"
)

SOURCE_FILES_ROUND_TRIP = """
SELECT unnest(['csv', 'json', 'parquet']) AS format, *
FROM (
    SELECT account_id, company_name, created_at, tier, count(subscription_id) AS subscription_rows,
        max(ended_at) AS last_ended_at, sum(price_usd)::DECIMAL(20, 2) AS price_total
    FROM accounts LEFT JOIN subscriptions USING (account_id) LEFT JOIN plans USING (plan_id) GROUP BY ALL
)"""


def _parse_timestamp(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?[+-](0\d|1[0-5])(:[0-5]\d)?"
    )
    in_range = f"{expr}[1:4] BETWEEN '1900' AND '2999' AND {expr}[12:13] <= '23'"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {in_range} THEN try_cast({expr} AS TIMESTAMPTZ) END"


SUBSCRIPTION_EXPORT_INGEST = f"""
WITH judged AS (
    SELECT line_id, string_split(line, ',') AS f, {_parse_timestamp("f[5]")} AS started_at, {_parse_timestamp("f[6]")} AS ended_at,
        CASE WHEN line = 'subscription_id,account_id,plan_id,status,started_at,ended_at' THEN 'header'
             WHEN line IS NULL OR len(f) <> 6 THEN 'field_count'
             WHEN NOT list_bool_and([regexp_full_match(id, '[0-9]{{1,18}}') FOR id IN f[1:3]]) THEN 'bad_id'
             WHEN f[4] NOT IN {STATUSES} THEN 'bad_status'
             WHEN started_at IS NULL OR (f[6] <> '' AND ended_at IS NULL) THEN 'bad_time' ELSE 'loaded' END AS outcome
    FROM export_lines
)
SELECT line_id, outcome, f[1]::BIGINT AS subscription_id, f[2]::BIGINT AS account_id, f[3]::BIGINT AS plan_id,
    f[4] AS status, started_at, ended_at
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'"""
