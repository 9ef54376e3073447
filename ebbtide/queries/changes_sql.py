"""DuckDB reference SQL for the queries in `changes`."""

from ebbtide.queries.definitions_sql import (
    MERGED_ACCOUNTS,
    MERGED_SUBSCRIPTIONS,
    VALID_SUBSCRIPTION_CHANGE,
    base,
    is_internal_name,
)
from ebbtide.queries.marts_sql import with_rolling_average
from ebbtide.queries.monthly_sql import MONTHLY_CHURN, build_churn_report_sql
from ebbtide.queries.staging_sql import CLEAN_BASE_VIEW

_MERGED_BASE = base(MERGED_ACCOUNTS, MERGED_SUBSCRIPTIONS)
_STATE_STRUCT = "struct_pack(account_id, plan_id, status, started_at, ended_at)"

SUBSCRIPTION_CHANGE_MERGE = f"SELECT * FROM {MERGED_SUBSCRIPTIONS}"

ACCOUNT_CHANGE_MERGE = f"""
SELECT merged.*,
    coalesce({is_internal_name("merged.company_name")} <> {is_internal_name("accounts.company_name")}, false)
        AS exclusion_flipped
FROM {MERGED_ACCOUNTS} merged LEFT JOIN accounts USING (account_id)"""

SUBSCRIPTION_VERSION_HISTORY = f"""
WITH steps AS (
    SELECT subscription_id, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS changed_at, {_STATE_STRUCT} AS state
    FROM subscriptions
    UNION SELECT subscription_id, change_id, changed_at, if(op = 'delete', NULL, {_STATE_STRUCT})
    FROM subscription_changes WHERE {VALID_SUBSCRIPTION_CHANGE}
),
effective AS (
    FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST)
)
SELECT subscription_id, version_no, unnest(state), changed_at AS valid_from, valid_to
FROM (
    SELECT *, count(state) OVER in_order AS version_no, lead(changed_at) OVER in_order AS valid_to
    FROM effective WINDOW in_order AS (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST)
)
WHERE state IS NOT NULL"""

INCREMENTAL_CLEAN_REFRESH = f"""
WITH stored AS ({CLEAN_BASE_VIEW}), rebuilt AS (WITH {_MERGED_BASE} FROM clean)
SELECT if(subscription_id IN (SELECT subscription_id FROM stored), 'updated', 'added') AS action, *
FROM (FROM rebuilt EXCEPT FROM stored)
UNION ALL SELECT 'removed', * FROM stored ANTI JOIN rebuilt USING (subscription_id)"""

INCREMENTAL_MART_REFRESH = f"""
SELECT rebuilt.*, stored.active_start AS previous_active_start, stored.churned AS previous_churned,
    rebuilt.active_start IS DISTINCT FROM stored.active_start
        OR rebuilt.churned IS DISTINCT FROM stored.churned AS restated
FROM ({with_rolling_average(build_churn_report_sql(_MERGED_BASE))}) rebuilt
    LEFT JOIN ({MONTHLY_CHURN}) stored USING (cohort_month)"""
