"""Constants and SQL fragments shared by the DuckDB reference queries."""

NOW = "TIMESTAMPTZ '2026-06-15 12:00:00+00'"
YEAR_START = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
YEAR_END = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
STATUSES = "('active', 'cancelled', 'paused')"
SUBSCRIPTION_COLUMNS = (
    "subscription_id, account_id, plan_id, status, started_at, ended_at"
)
ACCOUNT_COLUMNS = (
    "account_id, company_name, created_at, tier, parent_account_id, is_internal"
)

VALID_SUBSCRIPTION_CHANGE = f"""coalesce(op = 'delete' OR (op IN ('insert', 'update') AND account_id IS NOT NULL
    AND plan_id IS NOT NULL AND started_at IS NOT NULL AND status IN {STATUSES}), false)"""
VALID_ACCOUNT_CHANGE = "coalesce(op = 'delete' OR (op IN ('insert', 'update') AND company_name IS NOT NULL), false)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `text`."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def is_internal_name(name_col: str = "company_name", parts: str = "test|demo") -> str:
    """Return a predicate that checks whether the lowercased name contains a match for the regex `parts`."""
    return f"regexp_matches({ascii_lower(name_col)}, '{parts}')"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_midnight(day: str) -> str:
    """Return SQL for midnight UTC at the start of `day`."""
    return f"(({day})::TIMESTAMP AT TIME ZONE 'UTC')"


def is_in_force_at(timestamp: str) -> str:
    """Return a predicate that checks whether a subscription is in force at `timestamp`, regardless of status."""
    return (
        f"(started_at < {timestamp} AND (ended_at IS NULL OR ended_at >= {timestamp}))"
    )


def is_active_at(timestamp: str) -> str:
    """Return a predicate that checks whether a subscription is active at `timestamp`."""
    return f"(status <> 'paused' AND {is_in_force_at(timestamp)})"


def half_up(dividend: str, divisor: str) -> str:
    """Return SQL for integer division rounded half up. Uses integer arithmetic because DuckDB divides decimals as doubles."""
    return f"((2 * ({dividend})::HUGEINT + ({divisor})::HUGEINT) // nullif(2 * ({divisor})::HUGEINT, 0))"


def half_even(dividend: str, divisor: str) -> str:
    """Return SQL for integer division rounded half to even."""
    abs_dividend = f"abs({dividend})::HUGEINT"
    rounds_down = (
        f"(2 * {abs_dividend}) % nullif(4 * ({divisor})::HUGEINT, 0) = ({divisor})"
    )
    return f"(sign({dividend}) * ({half_up(abs_dividend, divisor)} - ({rounds_down})::INT))"


def pct(numerator: str, denominator: str, scale: int = 2, rounding=half_up) -> str:
    """Return SQL for `100 * numerator / denominator` as a double, rounded to `scale` decimal places."""
    return f"({rounding(f'{10 ** (scale + 2)} * ({numerator})', denominator)}::DOUBLE / {10**scale})"


def mean_pct(rate: str, over_clause: str = "") -> str:
    """Return SQL for the mean of two-decimal rates, rounded half to even to two decimal places."""
    return f"({half_even(f'sum(round({rate} * 100)::BIGINT) {over_clause}', f'count({rate}) {over_clause}')}::DOUBLE / 100)"


def months(
    first_month: str = "DATE '2025-07-01'", last_month: str = "DATE '2026-06-01'"
) -> str:
    """Return a date spine subquery with each `month` in the inclusive range and its start timestamp `t`."""
    series = f"generate_series({first_month}::TIMESTAMP, {last_month}::TIMESTAMP, INTERVAL 1 MONTH)"
    return f"(SELECT m::DATE AS month, {utc_midnight('m')} AS t FROM (SELECT unnest({series}) AS m))"


def base(
    accounts: str = "accounts",
    subscriptions: str = "subscriptions",
    is_customer: str = f"NOT {is_internal_name()}",
    is_successor: str = "successor.started_at = s.ended_at",
) -> str:
    """Return the CTEs for `customers`, their `clean` subscriptions and the `churns` among those."""
    return f"""
customers AS (FROM {accounts} WHERE {is_customer}),
clean AS (
    SELECT s.*, EXISTS (
        FROM {subscriptions} successor WHERE successor.account_id = s.account_id AND {is_successor}
    ) AS is_plan_change_end
    FROM {subscriptions} s SEMI JOIN customers USING (account_id)
),
churns AS (
    SELECT *, {utc_month("ended_at")} AS month FROM clean
    WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
)"""


def merged(table: str, change_log: str, key: str, columns: str, is_valid: str) -> str:
    """Return a subquery that applies the latest valid change per key to `table`, as an upsert or a delete."""
    latest_changes = f"(SELECT DISTINCT ON ({key}) * FROM {change_log} WHERE {is_valid} ORDER BY {key}, change_id DESC)"
    return f"""(
    SELECT {columns} FROM {table} ANTI JOIN {latest_changes} USING ({key})
    UNION ALL SELECT {columns} FROM {latest_changes} WHERE op <> 'delete'
)"""


BASE_CTES = base()
YEAR_MONTHS = months()
HALF_YEAR_MONTHS = months("DATE '2026-01-01'")
ENDED_IN_YEAR = f"ended_at >= {YEAR_START} AND ended_at < {YEAR_END}"

MERGED_ACCOUNTS = merged(
    "accounts", "account_changes", "account_id", ACCOUNT_COLUMNS, VALID_ACCOUNT_CHANGE
)
MERGED_SUBSCRIPTIONS = merged(
    "subscriptions",
    "subscription_changes",
    "subscription_id",
    SUBSCRIPTION_COLUMNS,
    VALID_SUBSCRIPTION_CHANGE,
)
