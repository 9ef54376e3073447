"""DuckDB reference SQL for the queries in `segments`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    ENDED_IN_YEAR,
    YEAR_MONTHS,
    is_active_at,
    mean_pct,
    utc_midnight,
    pct,
)
from ebbtide.queries.staging_sql import PLAN_AT_MONTH_START


def build_segment_metrics_sql(segment_columns: str = "plan_name, billing_cycle") -> str:
    """Build the SQL for starting and churned account counts and MRR, grouped by month and `segment_columns`."""
    return f"""
WITH {BASE_CTES},
held AS (
    SELECT month, {segment_columns}, count(*) AS active_start, sum(price_usd)::DECIMAL(20, 2) AS mrr_at_start
    FROM ({PLAN_AT_MONTH_START}) GROUP BY ALL
)
SELECT month, {segment_columns}, active_start, mrr_at_start, count(DISTINCT account_id) AS churned,
    coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS churned_mrr
FROM held LEFT JOIN (FROM churns JOIN plans USING (plan_id)) USING (month, {segment_columns})
GROUP BY ALL"""


_ACCOUNT_CHURN_SELECT = f"SELECT * EXCLUDE (mrr_at_start, churned_mrr), {pct('churned', 'active_start')} AS churn_rate_pct"

CHURN_BY_PLAN = f"{_ACCOUNT_CHURN_SELECT} FROM ({build_segment_metrics_sql()}) ORDER BY month, plan_name, billing_cycle"

CHURN_BY_TIER = f"{_ACCOUNT_CHURN_SELECT} FROM ({build_segment_metrics_sql('plan_name')}) ORDER BY month, plan_name"

AVERAGE_CHURN_BY_TIER = f"""
SELECT plan_name, count(*) AS months, {mean_pct("churn_rate_pct")} AS avg_churn_rate_pct
FROM ({CHURN_BY_TIER}) GROUP BY plan_name"""

TIER_CHURN_MATRIX = f"""
SELECT month, strftime(month, '%b %Y') AS month_label,
    coalesce(max(churn_rate_pct) FILTER (plan_name = 'Enterprise'), 0) AS enterprise_pct,
    coalesce(max(churn_rate_pct) FILTER (plan_name = 'Growth'), 0) AS growth_pct,
    coalesce(max(churn_rate_pct) FILTER (plan_name = 'Starter'), 0) AS starter_pct
FROM ({CHURN_BY_TIER}) GROUP BY month"""

ARR_LOST_BY_SEGMENT = f"""
SELECT month, plan_name, billing_cycle, active_start, churned, {pct("churned", "active_start")} AS logo_churn_rate_pct,
    churned_mrr, (12 * churned_mrr)::DECIMAL(20, 2) AS arr_lost
FROM ({build_segment_metrics_sql()}) WHERE churned > 0"""

PLAN_TOTAL_RECONCILIATION = f"""
WITH {BASE_CTES},
report AS ({CHURN_BY_PLAN}),
per_account AS (
    SELECT month, account_id, count(DISTINCT (plan_name, billing_cycle)) FILTER (active_start IS NOT NULL) AS shown
    FROM churns LEFT JOIN plans USING (plan_id) LEFT JOIN report USING (month, plan_name, billing_cycle)
    WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
    GROUP BY ALL
)
SELECT month, count(*) AS total_churned, count(*) FILTER (shown = 0) AS dropped_accounts,
    coalesce(sum(shown - 1) FILTER (shown > 0), 0)::BIGINT AS extra_counts,
    (SELECT coalesce(sum(churned), 0) FROM report WHERE report.month = per_account.month)::BIGINT AS segment_churned
FROM per_account GROUP BY month"""

TOP_CHURNED_ACCOUNTS = f"""
WITH {BASE_CTES},
losses AS (
    SELECT month, account_id, company_name, count(*) AS churn_rows,
        coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS churned_mrr
    FROM churns JOIN customers USING (account_id) LEFT JOIN plans USING (plan_id)
    WHERE {ENDED_IN_YEAR} GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY churned_mrr DESC, account_id)::INT AS loss_rank,
    * EXCLUDE (month)
FROM losses QUALIFY loss_rank <= 10"""

_MONTHLY_PLAN_CTES = f"""
held AS (
    SELECT DISTINCT ON (month, account_id) month, account_id, plan_id, coalesce(price_usd, 0) AS price
    FROM clean LEFT JOIN plans USING (plan_id) JOIN {YEAR_MONTHS} ON {is_active_at("t")}
    ORDER BY month, account_id, started_at DESC, subscription_id DESC
),
held_next AS (SELECT * REPLACE ((month - INTERVAL 1 MONTH)::DATE AS month) FROM held)"""

ACCOUNT_GROWTH_BRIDGE = f"""
WITH {BASE_CTES}, {_MONTHLY_PLAN_CTES}
SELECT month,
    CASE WHEN held.price IS NULL AND first_start >= {utc_midnight("month")} THEN 'new'
         WHEN held.price IS NULL THEN 'returned'
         WHEN held_next.price IS NULL THEN 'left'
         WHEN held_next.price > held.price THEN 'upgraded'
         WHEN held_next.price < held.price THEN 'downgraded' ELSE 'unchanged' END AS movement,
    count(*) AS total_accounts,
    sum(coalesce(held_next.price, 0) - coalesce(held.price, 0))::DECIMAL(20, 2) AS mrr_change
FROM held FULL JOIN held_next USING (month, account_id)
    JOIN (SELECT account_id, min(started_at) AS first_start FROM clean GROUP BY ALL) USING (account_id)
WHERE month BETWEEN DATE '2025-07-01' AND DATE '2026-05-01'
GROUP BY ALL"""

CHURN_RATE_FORECAST = f"""
WITH points AS (
    SELECT plan_name, billing_cycle, month(month) - 1 AS x, 100 * churned / active_start AS y
    FROM ({CHURN_BY_PLAN}) WHERE month < DATE '2026-06-01'
),
lines AS (
    SELECT plan_name, billing_cycle, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
        (avg(x * y) - mean_x * mean_y) / (avg(x * x) - mean_x * mean_x) AS slope
    FROM points GROUP BY plan_name, billing_cycle HAVING n >= 3
)
SELECT plan_name, billing_cycle, make_date(2026, x + 1, 1) AS month, n AS months_used,
    greatest(mean_y + slope * (x - mean_x), 0) AS forecast_rate_pct
FROM (SELECT *, unnest([5, 6, 7]) AS x FROM lines)"""

PLAN_MIX_PROJECTION = f"""
WITH RECURSIVE {BASE_CTES}, {_MONTHLY_PLAN_CTES},
chances AS (
    SELECT held.plan_id, held_next.plan_id AS next_plan_id,
        count(*) / sum(count(*)) OVER (PARTITION BY held.plan_id) AS chance
    FROM held LEFT JOIN held_next USING (month, account_id)
    WHERE month < DATE '2026-06-01' GROUP BY held.plan_id, held_next.plan_id
),
projected AS (
    SELECT month, plan_id, count(*)::DOUBLE AS expected_accounts FROM held WHERE month = DATE '2026-06-01' GROUP BY ALL
    UNION ALL
    SELECT (month + INTERVAL 1 MONTH)::DATE, CASE WHEN chance IS NULL THEN plan_id ELSE next_plan_id END AS landed_on,
        sum(expected_accounts * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (plan_id)
    WHERE month < DATE '2027-06-01' AND landed_on IS NOT NULL GROUP BY ALL
)
SELECT * FROM projected WHERE month > DATE '2026-06-01'"""

# The exact counts that `approx_active_accounts` estimates.
EXACT_ACTIVE_ACCOUNTS = f"""
WITH {BASE_CTES}
SELECT period, plan_id, count(DISTINCT account_id) AS accounts
FROM (
    SELECT unnest([strftime(month, '%Y-%m'), year(month) || '-Q' || quarter(month), 'all']) AS period,
        plan_id, account_id
    FROM clean JOIN {YEAR_MONTHS} ON {is_active_at("t")}
)
GROUP BY ALL"""
