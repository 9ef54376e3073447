"""DuckDB reference SQL for the results of the queries in `streams` after all micro-batches are processed."""

from ebbtide.queries.definitions_sql import (
    VALID_SUBSCRIPTION_CHANGE,
    utc_day,
    is_internal_name,
)
from ebbtide.queries.monthly_sql import MONTHLY_CHURN
from ebbtide.queries.quality_sql import SUBSCRIPTION_OVERLAPS

_VALID_CHANGES = (
    f"(SELECT DISTINCT * FROM subscription_changes WHERE {VALID_SUBSCRIPTION_CHANGE})"
)

STREAM_CHANGE_INGEST = f"""
SELECT {utc_day("changed_at")} AS day, if({VALID_SUBSCRIPTION_CHANGE}, op, 'invalid') AS outcome, count(*) AS changes,
    count(*) FILTER (delay > 300000000) AS late_changes, max(delay) AS max_delay_micros
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM subscription_changes)
GROUP BY ALL"""

STREAM_SUBSCRIPTION_UPSERT = f"""
SELECT DISTINCT ON (subscription_id) subscription_id,
    if(op = 'delete', NULL, COLUMNS(['account_id', 'plan_id', 'status', 'started_at', 'ended_at'])),
    op = 'delete' AS is_deleted, change_id AS last_change_id, changed_at AS last_changed_at
FROM {_VALID_CHANGES} ORDER BY subscription_id, change_id DESC"""

STREAM_CANCELLATION_WINDOWS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS changes, count(*) FILTER (op = 'insert') AS opened,
    count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (status = 'paused') AS paused
FROM {_VALID_CHANGES} ANTI JOIN (FROM accounts WHERE {is_internal_name()}) USING (account_id)
WHERE op <> 'delete' GROUP BY ALL"""

STREAM_CANCELLATION_VERDICTS = f"""
SELECT c.change_id, c.subscription_id, c.account_id, c.ended_at,
    if(max(s.subscription_id) IS NULL, 'churn', 'plan_change') AS verdict, max(s.subscription_id) AS successor_id
FROM {_VALID_CHANGES} c SEMI JOIN (FROM accounts WHERE NOT {is_internal_name()}) USING (account_id)
    LEFT JOIN (FROM {_VALID_CHANGES} WHERE op = 'insert') s ON s.account_id = c.account_id AND s.started_at = c.ended_at
        AND abs(epoch_us(s.changed_at) - epoch_us(c.changed_at)) <= 3600000000
WHERE c.op <> 'delete' AND c.status = 'cancelled' AND c.ended_at IS NOT NULL
GROUP BY c.change_id, c.subscription_id, c.account_id, c.ended_at"""

STREAM_MONTHLY_CHURN = MONTHLY_CHURN

STREAM_OVERLAP_ALERTS = f"""
SELECT account_id, subscription_id_1, subscription_id_2, overlap_start, overlap_end FROM ({SUBSCRIPTION_OVERLAPS})"""
