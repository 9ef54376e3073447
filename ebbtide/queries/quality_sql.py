"""DuckDB reference SQL for the queries in `quality`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    MERGED_ACCOUNTS,
    MERGED_SUBSCRIPTIONS,
    NOW,
    YEAR_MONTHS,
    base,
    is_internal_name,
    pct,
)
from ebbtide.queries.lifecycle_sql import CANCELLATION_BREAKDOWN
from ebbtide.queries.monthly_sql import MONTHLY_CHURN, build_churn_report_sql

_SPANS_CTE = f"spans AS (SELECT *, coalesce(ended_at, {NOW}) AS until FROM clean WHERE until > started_at)"

SUBSCRIPTION_OVERLAPS = f"""
WITH {BASE_CTES}, {_SPANS_CTE}
SELECT account_id, a.subscription_id AS subscription_id_1, b.subscription_id AS subscription_id_2,
    a.status AS status_1, b.status AS status_2, a.started_at AS started_1, b.started_at AS started_2,
    greatest(started_1, started_2) AS overlap_start, least(a.until, b.until) AS overlap_end,
    epoch_us(overlap_end) - epoch_us(overlap_start) AS overlap_micros
FROM spans a JOIN spans b USING (account_id)
WHERE subscription_id_1 < subscription_id_2 AND overlap_start < overlap_end
ORDER BY account_id, overlap_start, subscription_id_1, subscription_id_2"""

OVERLAP_COUNTS_BY_ACCOUNT = f"""
WITH pairs AS ({SUBSCRIPTION_OVERLAPS}),
sides AS (
    SELECT account_id, subscription_id_1 AS id, started_2 <= started_1 AS open_at_start FROM pairs
    UNION ALL SELECT account_id, subscription_id_2, started_1 <= started_2 FROM pairs
)
SELECT account_id, (sum(partners) // 2)::BIGINT AS overlap_pairs, count(*) AS subscriptions_involved,
    max(open_then) + 1 AS peak_concurrent
FROM (SELECT account_id, id, count(*) AS partners, count(*) FILTER (open_at_start) AS open_then FROM sides GROUP BY ALL)
GROUP BY account_id"""

ORPHAN_ACCOUNTS = f"""
SELECT account_id, company_name, created_at FROM accounts ANTI JOIN subscriptions USING (account_id)
WHERE NOT {is_internal_name()}"""

CANCELLED_WITHOUT_END = f"""
WITH {BASE_CTES}
SELECT subscription_id, account_id, plan_id, started_at,
    (SELECT count(*) FROM {YEAR_MONTHS} WHERE t > c.started_at)::INT AS months_counted_active,
    (SELECT min(started_at) FROM clean o WHERE o.account_id = c.account_id AND o.started_at > c.started_at)
        AS next_started_at
FROM clean c WHERE status = 'cancelled' AND ended_at IS NULL"""

CHURN_RATE_ANOMALIES = f"""
SELECT *, if(active_start > 0 AND 100 * churned > 15 * active_start, 'WARN', 'PASS') AS result,
    coalesce(churn_rate_pct > 15 AND active_start > 10, false) AS fails_test
FROM ({MONTHLY_CHURN}) WHERE churned > 0"""

VALIDATION_REPORT = f"""
WITH {BASE_CTES},
counted AS (
    SELECT 2 AS check_no, count(*) AS found, 'FAIL' AS severity
    FROM clean JOIN accounts USING (account_id) WHERE {is_internal_name()}
    UNION ALL SELECT 3, count(*), 'WARN' FROM ({SUBSCRIPTION_OVERLAPS})
    UNION ALL SELECT 5, count(*), 'INFO' FROM ({ORPHAN_ACCOUNTS})
    UNION ALL SELECT 6, count(*), 'FAIL' FROM clean WHERE status = 'cancelled' AND ended_at IS NULL
),
checks AS (
    SELECT check_no, 'all' AS period, found, NULL::BIGINT AS base, if(found = 0, 'PASS', severity) AS result
    FROM counted
    UNION ALL SELECT 1, 'all', plan_change_rows, cancelled_rows, NULL FROM ({CANCELLATION_BREAKDOWN})
    UNION ALL SELECT 4, strftime(cohort_month, '%Y-%m'), churned, active_start, result FROM ({CHURN_RATE_ANOMALIES})
)
SELECT check_no, period, found, base, {pct("found", "base")} AS pct, result FROM checks"""

QUALITY_SCORECARD = f"""
WITH checks AS ({VALIDATION_REPORT}),
counted AS (
    SELECT 'leakage' AS check_name, found, 'rows' AS unit FROM checks WHERE check_no = 2
    UNION ALL SELECT 'overlaps', found, 'pairs' FROM checks WHERE check_no = 3
    UNION ALL SELECT 'missing_end', found, 'rows' FROM checks WHERE check_no = 6
    UNION ALL SELECT 'churn_spikes', count(*), 'months' FROM checks WHERE check_no = 4 AND result = 'WARN'
)
SELECT check_name, if(found = 0, 'PASS', 'WARN') AS result, found::DOUBLE AS figure, unit FROM counted
UNION ALL SELECT 'plan_change_noise', 'PASS', plan_change_share_pct, 'percent' FROM ({CANCELLATION_BREAKDOWN})"""

INTERNAL_LEAKAGE_AUDIT = f"""
SELECT account_id, staged.company_name AS staged_name, changed.company_name AS current_name,
    count(subscription_id) AS leaked_rows
FROM accounts staged JOIN {MERGED_ACCOUNTS} changed USING (account_id) LEFT JOIN subscriptions USING (account_id)
WHERE NOT {is_internal_name("staged_name")} AND {is_internal_name("current_name")}
GROUP BY ALL"""

CHURN_RECONCILIATION = f"""
SELECT cohort_month, recount.churned AS expected_churned, mart.churned AS mart_churned
FROM ({build_churn_report_sql(base(subscriptions=MERGED_SUBSCRIPTIONS))}) recount JOIN ({MONTHLY_CHURN}) mart USING (cohort_month)
WHERE expected_churned NOT IN (0, mart_churned)"""
