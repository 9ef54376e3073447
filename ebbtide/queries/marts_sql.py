"""DuckDB reference SQL for the queries in `marts`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    STATUSES,
    base,
    half_even,
    mean_pct,
    utc_month,
    is_internal_name,
    pct,
)
from ebbtide.queries.imports_sql import build_load_ctes
from ebbtide.queries.lifecycle_sql import CANCELLATION_BREAKDOWN, FIRST_VS_RECHURN
from ebbtide.queries.monthly_sql import (
    CHURN_DISPLAY_SERIES,
    MONTHLY_CHURN,
    build_churn_report_sql,
)
from ebbtide.queries.quality_sql import SUBSCRIPTION_OVERLAPS, VALIDATION_REPORT
from ebbtide.queries.segments_sql import CHURN_BY_TIER, build_segment_metrics_sql


def with_rolling_average(report_sql: str) -> str:
    """Add a three-month rolling average to the monthly `report_sql`, summing the rates as exact fractions."""
    lag_columns = ", ".join(
        f"""lag(if(active_start > 0, churned, 0), {offset}, 0) OVER by_month::HUGEINT AS n{offset},
        lag(greatest(active_start, 1), {offset}, 1) OVER by_month::HUGEINT AS d{offset}"""
        for offset in range(3)
    )
    return f"""
SELECT cohort_month, active_start, churned, churn_rate_pct,
    {pct("n0 * d1 * d2 + n1 * d0 * d2 + n2 * d0 * d1", "rates * d0 * d1 * d2")} AS churn_rate_3mo_avg
FROM (
    SELECT *, count(churn_rate_pct) OVER (by_month ROWS 2 PRECEDING) AS rates, {lag_columns}
    FROM ({report_sql}) WINDOW by_month AS (ORDER BY cohort_month)
)"""


MART_MONTHLY_CHURN = with_rolling_average(MONTHLY_CHURN)

MART_CHURN_BY_PLAN = f"""
SELECT *, {pct("churned", "active_start")} AS logo_churn_rate_pct,
    {pct("churned_mrr * 100", "mrr_at_start * 100")} AS mrr_churn_rate_pct
FROM ({build_segment_metrics_sql()})"""

MART_FIRST_VS_RECHURN = f"""
SELECT churn_type, total_accounts, {pct("total_accounts", "sum(total_accounts) OVER ()", 1)} AS pct_of_total_churns
FROM ({FIRST_VS_RECHURN})"""

MART_SUBSCRIPTION_OVERLAPS = (
    f"SELECT * EXCLUDE (started_1, started_2) FROM ({SUBSCRIPTION_OVERLAPS})"
)

LOAD_TO_MARTS_RUN = with_rolling_average(
    build_churn_report_sql(
        f"{build_load_ctes()}, {base('loaded_accounts', 'loaded_subscriptions')}"
    )
)

_RELATION_CTES = f"""{BASE_CTES},
stg_accounts AS (SELECT account_id, company_name, created_at FROM customers),
stg_plans AS (FROM plans), stg_subscriptions AS (FROM clean),
mart_monthly_churn AS ({MART_MONTHLY_CHURN}), mart_churn_by_plan AS ({MART_CHURN_BY_PLAN}),
mart_first_vs_rechurn AS ({MART_FIRST_VS_RECHURN}), mart_subscription_overlaps AS ({MART_SUBSCRIPTION_OVERLAPS})"""

MARTS_FULL_REFRESH = f"""
WITH {_RELATION_CTES}
SELECT relation, if(relation LIKE 'stg%', 'view', 'table') AS materialized, row_count,
    coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'stg_accounts' AS relation, count(*) AS row_count, count(created_at) AS total FROM stg_accounts
    UNION ALL SELECT 'stg_plans', count(*), count(price_usd) FROM stg_plans
    UNION ALL SELECT 'stg_subscriptions', count(*), count(*) FILTER (is_plan_change_end) FROM stg_subscriptions
    UNION ALL SELECT 'mart_monthly_churn', count(*), sum(churned) FROM mart_monthly_churn
    UNION ALL SELECT 'mart_churn_by_plan', count(*), sum(churned) FROM mart_churn_by_plan
    UNION ALL SELECT 'mart_first_vs_rechurn', count(*), sum(total_accounts) FROM mart_first_vs_rechurn
    UNION ALL SELECT 'mart_subscription_overlaps', count(*), count(DISTINCT account_id) FROM mart_subscription_overlaps
)"""

VALIDATED_MARTS_REFRESH = VALIDATION_REPORT

PUBLISHED_MARTS_SQL = f"""
WITH {_RELATION_CTES}
SELECT cohort_month, churned, churn_rate_pct,
    (SELECT sum(churned_mrr)::DECIMAL(20, 2) FROM mart_churn_by_plan WHERE month = cohort_month) AS churned_mrr,
    (SELECT count(*) FROM mart_subscription_overlaps WHERE {utc_month("overlap_start")} = cohort_month) AS overlap_pairs,
    (SELECT pct_of_total_churns FROM mart_first_vs_rechurn WHERE churn_type = 're_churn') AS rechurn_pct
FROM mart_monthly_churn"""

SUBSCRIPTION_HISTORY_STORE = f"""
WITH {BASE_CTES}
SELECT coalesce(strftime({utc_month("ended_at")}, '%Y-%m'), 'open') AS period, count(*) AS row_count,
    count(DISTINCT account_id) AS total_accounts, count(*) FILTER (is_plan_change_end) AS flagged_rows,
    min(started_at) AS first_started_at
FROM clean GROUP BY ALL"""

_RELATIONS_BY_LAYER = {
    "source": ("plans", "accounts", "subscriptions"),
    "staging": ("stg_plans", "stg_accounts", "stg_subscriptions"),
    "mart": (
        "mart_monthly_churn",
        "mart_churn_by_plan",
        "mart_first_vs_rechurn",
        "mart_subscription_overlaps",
    ),
}

# The data dictionary's column statistics, without the descriptions.
COLUMN_MEASURES = f"WITH {_RELATION_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, column_name, '{layer}' AS layer, unnest(measures)
    FROM (
        SELECT {{
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)), distinct_count: count(DISTINCT COLUMNS(*))
        }}
        FROM {relation}
    ) UNPIVOT (measures FOR column_name IN (COLUMNS(*)))"""
    for layer, relations in _RELATIONS_BY_LAYER.items()
    for relation in relations
)

_PRIMARY_KEYS = {
    "accounts": "account_id",
    "plans": "plan_id",
    "subscriptions": "subscription_id",
    "stg_accounts": "account_id",
    "stg_plans": "plan_id",
    "stg_subscriptions": "subscription_id",
    "mart_monthly_churn": "cohort_month",
    "mart_first_vs_rechurn": "churn_type",
}
_NOT_NULL_COLUMNS = [
    *_PRIMARY_KEYS.items(),
    ("accounts", "company_name"),
    *(
        ("subscriptions", column)
        for column in ("account_id", "plan_id", "status", "started_at")
    ),
    *(("stg_subscriptions", column) for column in ("account_id", "is_plan_change_end")),
    ("mart_monthly_churn", "churn_rate_pct"),
    *(
        ("mart_churn_by_plan", column)
        for column in ("logo_churn_rate_pct", "mrr_churn_rate_pct")
    ),
]
_ACCEPTED_VALUES = [
    ("subscriptions", "status", STATUSES),
    ("stg_subscriptions", "status", STATUSES),
    ("stg_subscriptions", "is_plan_change_end", "(true, false)"),
    ("stg_plans", "billing_cycle", "('monthly', 'annual')"),
    ("mart_first_vs_rechurn", "churn_type", "('first_churn', 're_churn')"),
]
# Each entry is (relation, column, test name, SQL clauses that return one row per failure).
_DATA_TESTS = [
    *(
        (table, key, "unique", f"GROUP BY {key} HAVING count({key}) > 1")
        for table, key in _PRIMARY_KEYS.items()
    ),
    *(
        (table, column, "not_null", f"WHERE {column} IS NULL")
        for table, column in _NOT_NULL_COLUMNS
    ),
    *(
        (
            table,
            column,
            "accepted_values",
            f"WHERE {column} NOT IN {values} GROUP BY {column}",
        )
        for table, column, values in _ACCEPTED_VALUES
    ),
    (
        "stg_subscriptions",
        "account_id",
        "relationships",
        "ANTI JOIN stg_accounts USING (account_id)",
    ),
    ("stg_accounts", "account_id", "no_test_accounts", f"WHERE {is_internal_name()}"),
    (
        "mart_monthly_churn",
        "churn_rate_pct",
        "rate_reasonable",
        "WHERE churn_rate_pct > 15 AND active_start > 10",
    ),
    (
        "mart_monthly_churn",
        "churned",
        "recount",
        "WHERE churned <> (SELECT count(DISTINCT account_id) FROM churns WHERE month = cohort_month)",
    ),
]

DATA_TEST_SUITE = f"WITH {_RELATION_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{column}' AS column_name, '{test}' AS test, count(*) AS failures,
    failures = 0 AS passed FROM (SELECT 1 FROM {relation} {clauses})"""
    for relation, column, test, clauses in _DATA_TESTS
)

BUILD_TEST_PUBLISH = f"""
WITH failed AS (SELECT relation AS tested FROM ({DATA_TEST_SUITE}) WHERE NOT passed)
SELECT *, failed_tests + failed_upstream_tests = 0 AS published, if(published, built_rows, NULL) AS published_rows
FROM (
    SELECT relation AS mart, row_count AS built_rows,
        (SELECT count(*) FROM failed WHERE tested = relation) AS failed_tests,
        (SELECT count(*) FROM failed WHERE tested NOT LIKE 'mart%') AS failed_upstream_tests
    FROM ({MARTS_FULL_REFRESH}) WHERE relation LIKE 'mart%'
)"""


def _build_trend_summary_sql(audience: str) -> str:
    peak_clause = (
        "ORDER BY churn_rate_pct DESC, cohort_month) FILTER (churn_rate_pct IS NOT NULL"
    )
    return f"""
SELECT *, last_active - first_active AS account_change,
    {half_even("100 * account_change", "first_active")}::BIGINT AS growth_pct
FROM (
    SELECT {mean_pct("churn_rate_pct")} AS avg_churn_rate_pct, max(churn_rate_pct) AS peak_rate_pct,
        first(month_label {peak_clause}) AS peak_month, first(churned {peak_clause}) AS peak_churned,
        arg_min(active_start, cohort_month) AS first_active, arg_max(active_start, cohort_month) AS last_active
    FROM ({CHURN_DISPLAY_SERIES}) WHERE audience = '{audience}'
)"""


DASHBOARD_REFRESH = f"""
SELECT avg_churn_rate_pct, first_active AS start_active, last_active AS active_now, growth_pct, peak_rate_pct,
    peak_month, cancelled_rows, plan_change_rows, plan_change_share_pct AS plan_change_pct
FROM ({_build_trend_summary_sql("dashboard")}) POSITIONAL JOIN ({CANCELLATION_BREAKDOWN})"""

ANALYSIS_REPORT = f"""
WITH tiers AS (
    SELECT plan_name, sum(round(churn_rate_pct * 100)) / count(*) AS mean_rate FROM ({CHURN_BY_TIER})
    WHERE plan_name IN ('Enterprise', 'Growth', 'Starter') GROUP BY plan_name
)
SELECT *, (SELECT first(plan_name ORDER BY mean_rate DESC, plan_name) FROM tiers) AS highest_churn_tier,
    (SELECT first(plan_name ORDER BY mean_rate, plan_name) FROM tiers) AS lowest_churn_tier
FROM ({_build_trend_summary_sql("report")})"""
