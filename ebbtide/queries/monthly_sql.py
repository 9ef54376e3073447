"""DuckDB reference SQL for the queries in `monthly`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    ENDED_IN_YEAR,
    YEAR_MONTHS,
    is_active_at,
    ascii_lower,
    base,
    utc_day,
    half_even,
    is_in_force_at,
    mean_pct,
    utc_midnight,
    utc_month,
    months,
    is_internal_name,
    pct,
)


def build_churn_report_sql(
    base_ctes: str = BASE_CTES, periods: str = YEAR_MONTHS, unit: str = "account_id"
) -> str:
    """Build the monthly churn report SQL over `base_ctes` and `periods`, counting distinct values of `unit`."""
    return f"""
WITH {base_ctes},
active AS (
    SELECT month, count(DISTINCT {unit}) AS n
    FROM clean JOIN customers USING (account_id) JOIN {periods} ON {is_active_at("t")} GROUP BY month
),
lost AS (SELECT month, count(DISTINCT {unit}) AS n FROM churns JOIN customers USING (account_id) GROUP BY month)
SELECT month AS cohort_month, coalesce(active.n, 0) AS active_start, coalesce(lost.n, 0) AS churned,
    {pct("churned", "active_start")} AS churn_rate_pct
FROM {periods} LEFT JOIN active USING (month) LEFT JOIN lost USING (month)
WHERE EXISTS (FROM clean)
ORDER BY month"""


MONTHLY_CHURN = build_churn_report_sql()

MONTHLY_CHURN_WITH_TOLERANCE = build_churn_report_sql(
    base(
        is_successor="epoch_us(successor.started_at) - epoch_us(s.ended_at) BETWEEN 0 AND 3600000000"
    )
)

MONTHLY_CHURN_STRICT_EXCLUSION = build_churn_report_sql(
    base(
        is_customer=f"is_internal IS NOT TRUE AND NOT {is_internal_name(parts='test|demo|qa|sandbox|internal')}"
    )
)

PARENT_ACCOUNT_CHURN = build_churn_report_sql(
    unit="coalesce(parent_account_id, account_id)"
)

QUARTER_CLOSE_SNAPSHOT = f"""
SELECT TIMESTAMPTZ '2024-10-01 00:00:00+00' AS as_of, *
FROM ({build_churn_report_sql(periods=months("DATE '2023-11-01'", "DATE '2024-10-01'"))})"""

MONTHLY_CHURN_BACKFILL = build_churn_report_sql(
    periods=months(f"(SELECT {utc_month('min(started_at)')} FROM clean)")
)

MONTHLY_CHURN_INCLUDING_PAUSED = f"""
WITH {BASE_CTES},
held AS (
    SELECT month AS cohort_month, account_id, bool_and(status = 'paused') AS all_paused
    FROM clean JOIN {YEAR_MONTHS} ON {is_in_force_at("t")} GROUP BY ALL
)
SELECT cohort_month, count(account_id) AS active_start, count(*) FILTER (all_paused) AS paused_only, churned,
    {pct("churned", "count(account_id)")} AS churn_rate_pct
FROM ({MONTHLY_CHURN}) LEFT JOIN held USING (cohort_month)
GROUP BY cohort_month, churned"""

NAIVE_VS_TRUE_CHURN = f"""
WITH {BASE_CTES},
naive AS (
    SELECT {utc_month("ended_at")} AS cohort_month, count(DISTINCT account_id) AS n
    FROM clean WHERE status = 'cancelled' GROUP BY ALL
)
SELECT cohort_month, active_start, coalesce(n, 0) AS naive_churned, churned AS true_churned,
    {pct("naive_churned", "active_start")} AS naive_rate_pct, churn_rate_pct AS true_rate_pct,
    round(naive_rate_pct - true_rate_pct, 2) AS gap_points
FROM ({MONTHLY_CHURN}) LEFT JOIN naive USING (cohort_month)"""

CHURN_BY_SIGNUP_TIER = f"""
WITH {BASE_CTES},
tiers AS (
    SELECT account_id, {ascii_lower("trim(tier, ' ')")} AS written,
        CASE WHEN written IN ('starter', 'growth', 'enterprise') THEN written ELSE 'unknown' END AS signup_tier
    FROM customers
),
facts AS (
    SELECT month, account_id, false AS is_churn FROM clean JOIN {YEAR_MONTHS} ON {is_active_at("t")}
    UNION SELECT month, account_id, true FROM churns WHERE {ENDED_IN_YEAR}
)
SELECT month AS cohort_month, signup_tier, count(*) FILTER (NOT is_churn) AS active_start,
    count(*) FILTER (is_churn) AS churned, {pct("churned", "active_start")} AS churn_rate_pct
FROM facts JOIN tiers USING (account_id)
GROUP BY month, signup_tier"""

MASKED_CHURN = f"""
WITH {BASE_CTES},
judged AS (
    SELECT month, account_id, EXISTS (
        FROM clean other
        WHERE other.account_id = c.account_id AND other.subscription_id <> c.subscription_id
            AND other.status <> 'paused' AND other.started_at < c.ended_at
            AND coalesce(other.ended_at > c.ended_at, true)
    ) AS masked
    FROM churns c WHERE {ENDED_IN_YEAR}
)
SELECT month AS cohort_month, count(DISTINCT account_id) AS churned,
    count(DISTINCT account_id) FILTER (NOT masked) AS fully_lost, churned - fully_lost AS masked_only,
    count(*) FILTER (masked) AS masked_rows
FROM judged GROUP BY month"""

CHURN_DISPLAY_SERIES = f"""
WITH monthly AS ({MONTHLY_CHURN}),
shown AS (
    SELECT 'dashboard' AS audience, cohort_month, strftime(cohort_month, '%b %y') AS month_label, active_start,
        churned, coalesce({pct("churned", "active_start", rounding=half_even)}, 0) AS churn_rate_pct
    FROM monthly
    UNION ALL
    SELECT 'report', cohort_month, strftime(cohort_month, '%b %Y'), active_start, churned, churn_rate_pct FROM monthly
)
SELECT *, {mean_pct("churn_rate_pct", "OVER recent")} AS rolling_avg_pct
FROM shown WINDOW recent AS (PARTITION BY audience ORDER BY cohort_month ROWS 2 PRECEDING)"""

DAILY_ACTIVE_ACCOUNTS = f"""
WITH {BASE_CTES},
days AS (SELECT DATE '2025-07-01' + range::INT AS day, {utc_midnight("day")} AS t FROM range(350)),
active AS (
    SELECT day, count(DISTINCT account_id) AS accounts, count(*) AS seats
    FROM clean JOIN days ON {is_active_at("t")} GROUP BY day
),
lost AS (SELECT {utc_day("ended_at")} AS day, count(DISTINCT account_id) AS accounts FROM churns GROUP BY ALL)
SELECT day, coalesce(active.accounts, 0) AS active_accounts, coalesce(seats, 0) AS active_subscriptions,
    coalesce(lost.accounts, 0) AS churned
FROM days LEFT JOIN active USING (day) LEFT JOIN lost USING (day)"""
