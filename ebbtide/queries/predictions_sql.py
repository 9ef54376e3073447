"""DuckDB reference SQL for the backtests: the scored accounts, their actual outcomes and a baseline ranking."""

from ebbtide.queries.definitions_sql import BASE_CTES, is_active_at

_CUTOFF = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
_HORIZON_END = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

CHURN_OUTCOMES = f"""
WITH {BASE_CTES}
SELECT account_id,
    account_id IN (SELECT account_id FROM churns WHERE ended_at >= {_CUTOFF} AND ended_at < {_HORIZON_END}) AS churned,
    count(*) FILTER (billing_cycle = 'monthly') AS baseline
FROM clean LEFT JOIN plans USING (plan_id) WHERE {is_active_at(_CUTOFF)} GROUP BY account_id"""

WINBACK_OUTCOMES = f"""
WITH {BASE_CTES},
comebacks AS (SELECT account_id FROM clean WHERE started_at >= {_CUTOFF} AND started_at < {_HORIZON_END}),
still_there AS (FROM clean WHERE started_at < {_CUTOFF} AND coalesce(ended_at >= {_CUTOFF}, true))
SELECT account_id, account_id IN (FROM comebacks) AS returned, epoch_us(max(ended_at)) AS baseline
FROM churns ANTI JOIN still_there USING (account_id) WHERE ended_at < {_CUTOFF} GROUP BY account_id"""
