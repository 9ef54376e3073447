"""DuckDB reference SQL for the queries in `lifecycle`."""

from ebbtide.queries.definitions_sql import (
    BASE_CTES,
    ENDED_IN_YEAR,
    NOW,
    YEAR_START,
    is_active_at,
    half_even,
    utc_midnight,
    utc_month,
    pct,
)

CHURN_SEQUENCE = f"""
WITH {BASE_CTES}
SELECT subscription_id, account_id, ended_at,
    row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS churn_seq,
    if(churn_seq = 1, 'first_churn', 're_churn') AS churn_type
FROM churns"""

FIRST_VS_RECHURN = f"""
SELECT churn_type, count(DISTINCT account_id) AS total_accounts,
    min(ended_at) AS earliest_churn_date, max(ended_at) AS latest_churn_date
FROM ({CHURN_SEQUENCE}) WHERE {ENDED_IN_YEAR} GROUP BY ALL ORDER BY churn_type"""

WINBACK_SEGMENTS = f"""
WITH {BASE_CTES}
SELECT account_id, company_name, if(count(*) = 1, 'first_churn', 're_churn') AS churn_type, count(*) AS churn_count,
    max(ended_at) AS last_churned_at, last(plan_id ORDER BY ended_at, subscription_id) AS last_plan_id,
    (epoch_us({NOW}) - epoch_us(last_churned_at)) // 86400000000 AS days_since_churn
FROM churns JOIN customers USING (account_id)
    ANTI JOIN (FROM clean WHERE ended_at IS NULL OR ended_at >= {NOW}) USING (account_id)
GROUP BY account_id, company_name HAVING last_churned_at >= {YEAR_START}"""

CANCELLATION_BREAKDOWN = f"""
WITH {BASE_CTES}
SELECT *, cancelled_rows - plan_change_rows AS true_churn_rows,
    {pct("plan_change_rows", "cancelled_rows")} AS pct_false_churn,
    {pct("plan_change_rows", "cancelled_rows", 1, half_even)} AS plan_change_share_pct,
    round(100 - plan_change_share_pct, 1) AS true_churn_share_pct
FROM (
    SELECT count(*) AS total_rows, count(*) FILTER (status = 'cancelled') AS cancelled_rows,
        count(*) FILTER (status = 'cancelled' AND is_plan_change_end) AS plan_change_rows
    FROM clean
)"""

CONTAMINATION_TREND = f"""
WITH {BASE_CTES},
monthly AS (
    SELECT {utc_month("ended_at")} AS month, count(*) AS cancelled_rows,
        count(*) FILTER (is_plan_change_end) AS plan_change_rows
    FROM clean WHERE status = 'cancelled' AND ended_at IS NOT NULL GROUP BY ALL
)
SELECT m.*, {pct("m.plan_change_rows", "m.cancelled_rows")} AS pct_false_churn,
    {pct("sum(past.plan_change_rows)", "sum(past.cancelled_rows)")} AS baseline_pct,
    round(pct_false_churn - baseline_pct, 2) AS shift_points
FROM monthly m LEFT JOIN monthly past ON date_diff('month', past.month, m.month) BETWEEN 1 AND 12
GROUP BY m.month, m.cancelled_rows, m.plan_change_rows"""

PLAN_CHANGE_GAP_PROFILE = f"""
WITH {BASE_CTES},
gaps AS (
    SELECT c.account_id, {utc_month("c.ended_at")} AS month, epoch_us(s.started_at) - epoch_us(c.ended_at) AS gap
    FROM (FROM clean WHERE status = 'cancelled' AND ended_at IS NOT NULL) c
        ASOF LEFT JOIN clean s ON s.account_id = c.account_id AND c.ended_at <= s.started_at
)
SELECT month,
    CASE WHEN gap IS NULL THEN 'none' WHEN gap = 0 THEN 'exact' WHEN gap <= 1000000 THEN 'second'
         WHEN gap <= 60000000 THEN 'minute' WHEN gap <= 3600000000 THEN 'hour'
         WHEN gap <= 86400000000 THEN 'day' ELSE 'later' END AS gap_band,
    count(*) AS cancelled_rows, count(DISTINCT account_id) AS total_accounts
FROM gaps GROUP BY ALL"""

PLAN_CHANGE_MATRIX = f"""
WITH {BASE_CTES},
moves AS (
    SELECT c.subscription_id, c.account_id, c.plan_id AS from_plan_id,
        arg_max(s.plan_id, s.subscription_id) AS to_plan_id
    FROM (FROM clean WHERE status = 'cancelled' AND {ENDED_IN_YEAR}) c JOIN clean s
        ON s.account_id = c.account_id AND s.started_at = c.ended_at AND s.subscription_id <> c.subscription_id
    GROUP BY ALL
)
SELECT from_plan_id, to_plan_id,
    CASE sign(b.price_usd - a.price_usd) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' WHEN 0 THEN 'lateral'
        ELSE 'unknown' END AS direction,
    count(*) AS changes, count(DISTINCT account_id) AS total_accounts,
    sum(b.price_usd - a.price_usd)::DECIMAL(20, 2) AS mrr_change
FROM moves LEFT JOIN plans a ON a.plan_id = from_plan_id LEFT JOIN plans b ON b.plan_id = to_plan_id
GROUP BY ALL"""

PLAN_CHANGE_CHAINS = f"""
WITH RECURSIVE {BASE_CTES},
links AS (
    SELECT c.subscription_id, max(p.subscription_id) AS predecessor
    FROM clean c JOIN clean p
        ON p.account_id = c.account_id AND p.ended_at = c.started_at AND p.started_at < c.started_at
    GROUP BY ALL
),
chains AS (
    SELECT subscription_id, account_id, subscription_id AS origin_subscription_id, plan_id AS origin_plan_id,
        started_at AS origin_started_at, 0::BIGINT AS changes_before
    FROM clean ANTI JOIN links USING (subscription_id)
    UNION ALL
    SELECT links.subscription_id, account_id, origin_subscription_id, origin_plan_id, origin_started_at,
        changes_before + 1
    FROM chains JOIN links ON predecessor = chains.subscription_id
)
SELECT * FROM chains"""

ACCOUNT_COVERAGE_SPELLS = f"""
WITH {BASE_CTES},
spans AS (SELECT *, coalesce(ended_at, {NOW}) AS until FROM clean WHERE status <> 'paused' AND until > started_at),
spell_starts AS (
    SELECT DISTINCT account_id, started_at AS spell_start FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.account_id = s.account_id
        AND o.started_at < s.started_at AND o.until >= s.started_at)
),
spells AS (
    SELECT s.account_id, spell_start, max(until) AS spell_end, count(*) AS subscription_rows,
        bool_or(ended_at IS NULL) AS is_open
    FROM spans s ASOF JOIN spell_starts b ON s.account_id = b.account_id AND s.started_at >= b.spell_start
    GROUP BY ALL
)
SELECT account_id, row_number() OVER in_time AS spell_no, * EXCLUDE (account_id),
    epoch_us(spell_start) - epoch_us(lag(spell_end) OVER in_time) AS gap_before_micros
FROM spells WINDOW in_time AS (PARTITION BY account_id ORDER BY spell_start)"""

COHORT_RETENTION = f"""
WITH {BASE_CTES},
members AS (SELECT account_id, {utc_month("min(started_at)")} AS start_month FROM clean GROUP BY account_id),
checks AS (
    SELECT *, {utc_midnight("start_month + to_months(months_since)")} AS t
    FROM (
        SELECT *, unnest(range(1, date_diff('month', start_month, DATE '2026-07-01')))::INT AS months_since
        FROM members
    )
)
SELECT start_month, months_since, count(DISTINCT checks.account_id) AS cohort_accounts,
    count(DISTINCT clean.account_id) FILTER ({is_active_at("t")}) AS active_accounts,
    {pct("active_accounts", "cohort_accounts")} AS retention_pct
FROM checks JOIN clean ON clean.account_id = checks.account_id
GROUP BY start_month, months_since"""

SUBSCRIPTION_SURVIVAL_CURVE = f"""
WITH {BASE_CTES},
observed AS (
    SELECT plan_name, billing_cycle, epoch_us(least(ended_at, {NOW})) - epoch_us(started_at) AS span,
        span // (30 * 86400000000) AS age_periods,
        subscription_id IN (SELECT subscription_id FROM churns WHERE ended_at <= {NOW}) AS is_event
    FROM clean JOIN plans USING (plan_id) WHERE status <> 'paused' AND span > 0
),
steps AS (
    SELECT plan_name, billing_cycle, e.age_periods, count(*) AS at_risk, events
    FROM (SELECT plan_name, billing_cycle, age_periods, count(*) AS events FROM observed WHERE is_event GROUP BY ALL) e
        JOIN observed o USING (plan_name, billing_cycle)
    WHERE o.age_periods >= e.age_periods GROUP BY ALL
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY plan_name, billing_cycle ORDER BY age_periods) AS survival
FROM steps"""

# The exact tenures whose percentiles `approx_tenure_percentiles` estimates.
SORTED_TENURES = f"""
WITH {BASE_CTES}
SELECT plan_name, billing_cycle, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)) AS tenures
FROM churns JOIN plans USING (plan_id) WHERE ended_at > started_at GROUP BY ALL"""
