"""DuckDB reference SQL for the queries in `staging`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    HALF_YEAR_MONTHS,
    ENDED_IN_YEAR,
    SUBSCRIPTION_COLUMNS,
    YEAR_MONTHS,
    is_active_at,
    is_internal_name,
)

STAGED_ACCOUNTS = f"SELECT account_id, company_name, created_at FROM accounts WHERE NOT {is_internal_name()}"

INTERNAL_ACCOUNTS = f"""
SELECT account_id, company_name, is_internal,
    CASE WHEN NOT {is_internal_name(parts="demo")} THEN 'test'
         WHEN NOT {is_internal_name(parts="test")} THEN 'demo' ELSE 'both' END AS matched,
    {is_internal_name(parts="(^|[^a-z])(test|demo)([^a-z]|$)")} AS whole_word,
    count(subscription_id) AS subscription_rows,
    count(*) FILTER (status = 'cancelled') AS cancelled_rows
FROM accounts LEFT JOIN subscriptions USING (account_id)
WHERE {is_internal_name()}
GROUP BY ALL"""

CLEAN_BASE_VIEW = f"WITH {BASE_CTES} SELECT * FROM clean"

SUBSCRIPTIONS_ACTIVE_AT = f"""
WITH {BASE_CTES}
SELECT {SUBSCRIPTION_COLUMNS}, plan_name, billing_cycle, price_usd
FROM clean JOIN plans USING (plan_id)
WHERE {is_active_at("TIMESTAMPTZ '2026-06-01 00:00:00+00'")}"""

ACTIVE_SUBSCRIPTION_MONTHS = f"""
WITH {BASE_CTES}
SELECT month, subscription_id, account_id, plan_id FROM clean JOIN {YEAR_MONTHS} ON {is_active_at("t")}"""

CHURN_EVENTS = f"""
WITH {BASE_CTES}
SELECT subscription_id, account_id, month, started_at, ended_at, plan_name, billing_cycle, price_usd
FROM churns LEFT JOIN plans USING (plan_id)
WHERE {ENDED_IN_YEAR}"""

PLAN_AT_MONTH_START = f"""
WITH {BASE_CTES}
SELECT DISTINCT ON (month, account_id) month, account_id, subscription_id, plan_name, billing_cycle, price_usd
FROM clean JOIN plans USING (plan_id) JOIN {HALF_YEAR_MONTHS} ON {is_active_at("t")}
ORDER BY month, account_id, started_at DESC, subscription_id DESC"""

DATASET_SUMMARY = f"""
WITH {BASE_CTES}
SELECT (SELECT count(*) FROM accounts) AS total_accounts,
    (SELECT count(*) FROM subscriptions) AS total_subscriptions,
    (SELECT count(*) FROM plans) AS total_plans,
    count(*) FILTER (NOT is_plan_change_end) AS true_churns,
    count(*) FILTER (is_plan_change_end) AS plan_changes
FROM clean WHERE status = 'cancelled'"""
