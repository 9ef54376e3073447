"""DuckDB reference SQL for the queries in `identity`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    ENDED_IN_YEAR,
    ascii_lower,
    base,
    is_internal_name,
)
from ebbtide.queries.monthly_sql import build_churn_report_sql

_NAME_KEYS_CTE = rf"""
named AS (
    SELECT account_id, created_at, parent_account_id,
        regexp_extract_all({ascii_lower("company_name")}, '(?:[a-z0-9]|[^\x00-\x7f])+') AS words,
        coalesce(array_to_string(
            CASE WHEN words[-1] IN ('inc', 'llc', 'ltd', 'gmbh', 'co', 'corp') THEN words[:-2] ELSE words END, ' '
        ), '') AS name_key
    FROM accounts WHERE NOT {is_internal_name()}
)"""

ULTIMATE_PARENT_ACCOUNTS = """
WITH RECURSIVE walks AS (
    SELECT account_id, [account_id] AS path, parent_account_id AS next_id FROM accounts
    UNION ALL
    SELECT walks.account_id, list_append(path, a.account_id), a.parent_account_id
    FROM walks JOIN accounts a ON a.account_id = next_id WHERE NOT list_contains(path, next_id)
),
ends AS (
    SELECT DISTINCT ON (account_id) account_id, path, coalesce(list_contains(path, next_id), false) AS reaches_loop,
        CASE WHEN reaches_loop THEN list_min(path[list_position(path, next_id):]) ELSE path[-1] END AS root_account_id
    FROM walks ORDER BY account_id, len(path) DESC
)
SELECT account_id, root_account_id, (list_position(path, root_account_id) - 1)::BIGINT AS depth, reaches_loop,
    count(*) OVER (PARTITION BY root_account_id) AS family_size
FROM ends"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {_NAME_KEYS_CTE},
links AS (
    SELECT a.account_id AS one, b.account_id AS other FROM named a JOIN named b ON b.account_id = a.parent_account_id
    UNION SELECT account_id, min(account_id) OVER (PARTITION BY name_key) FROM named WHERE length(name_key) >= 5
),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached AS (
    SELECT account_id, account_id AS origin FROM named
    WHERE account_id NOT IN (SELECT one FROM edges WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN edges ON one = account_id WHERE other > origin
)
SELECT account_id, min(origin) AS customer_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY account_id"""

CUSTOMER_GROUP_CHURN = build_churn_report_sql(
    base(
        accounts=f"(FROM accounts JOIN ({CUSTOMER_IDENTITY_GROUPS}) USING (account_id))"
    ),
    unit="customer_id",
)

CUSTOMER_GROUP_RECHURN = f"""
WITH {BASE_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ended_at, subscription_id) AS of_customer,
        row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS of_account
    FROM churns JOIN ({CUSTOMER_IDENTITY_GROUPS}) USING (account_id)
)
SELECT if(of_customer = 1, 'first_churn', 're_churn') AS churn_type, count(*) AS churn_rows,
    count(DISTINCT account_id) AS total_accounts, count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (of_account = 1) AS first_for_account
FROM numbered WHERE {ENDED_IN_YEAR} GROUP BY ALL"""

RETURNING_CUSTOMER_ACCOUNTS = f"""
WITH {BASE_CTES}, {_NAME_KEYS_CTE}
SELECT DISTINCT ON (later.account_id) later.account_id, name_key,
    earlier.account_id AS previous_account_id, ended_at AS previous_churned_at
FROM named later JOIN named earlier USING (name_key) JOIN churns ON churns.account_id = earlier.account_id
WHERE length(name_key) >= 5 AND earlier.account_id <> later.account_id AND ended_at < later.created_at
ORDER BY later.account_id, ended_at DESC, earlier.account_id"""

SIMILAR_COMPANY_NAMES = f"""
WITH {_NAME_KEYS_CTE},
keys AS (SELECT name_key, min(account_id) AS account_id FROM named WHERE length(name_key) >= 12 GROUP BY ALL),
shortened AS (
    SELECT *, substr(name_key, 1, place - 1) || substr(name_key, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name_key))) AS place FROM keys)
),
slips AS (
    SELECT a.account_id AS one, b.account_id AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT a.account_id, b.account_id FROM shortened a JOIN keys b ON b.name_key = a.rest
)
SELECT DISTINCT a.account_id AS account_id_1, b.account_id AS account_id_2,
    a.name_key AS name_key_1, b.name_key AS name_key_2
FROM slips JOIN keys a ON a.account_id = least(one, other) JOIN keys b ON b.account_id = greatest(one, other)
WHERE one <> other"""
