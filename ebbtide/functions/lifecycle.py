"""Column expressions that classify accounts as internal and subscriptions as active or cancelled."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.billing import ChurnRules
from ebbtide.functions.names import contains_any
from ebbtide.periods import Periods, to_utc

FIRST_CHURN = "first_churn"
RE_CHURN = "re_churn"


def is_internal(rules: ChurnRules, name_col: str = "company_name") -> Column:
    """Check whether an account is internal rather than a customer."""
    has_internal_name = contains_any(name_col, rules.internal_name_parts)
    return (
        has_internal_name | F.col("is_internal").eqNullSafe(True)
        if rules.use_internal_flag
        else has_internal_name
    )


def is_cancelled() -> Column:
    """Check whether a subscription's status is cancelled, which covers both churn and plan changes."""
    return F.col("status") == "cancelled"


def has_active_status(rules: ChurnRules) -> Column:
    """Check whether a subscription's status allows it to count as active.

    Billing stores only the current status, so a paused subscription is also excluded from past months.
    """
    return F.lit(True) if rules.include_paused else F.col("status") != "paused"


def is_active_at(timestamp: datetime, rules: ChurnRules) -> Column:
    """Check whether a subscription is active at `timestamp` (start exclusive, end inclusive)."""
    return _is_active_within(timestamp, timestamp, rules)


def is_active_in_any_period(periods: Periods, rules: ChurnRules) -> Column:
    """Check whether a subscription is active at the start of any period. Literal bounds enable predicate pushdown."""
    first_slot, last_slot = in_force_slot_range(periods)
    return _is_active_within(
        periods.start, periods.start_of(periods.size - 1), rules
    ) & (first_slot <= last_slot)


def _is_active_within(start: datetime, end: datetime, rules: ChurnRules) -> Column:
    not_ended = F.col("ended_at").isNull() | (F.col("ended_at") >= to_utc(start))
    return has_active_status(rules) & (F.col("started_at") < to_utc(end)) & not_ended


def in_force_slot_range(periods: Periods) -> tuple[Column, Column]:
    """Return the first and last period slot at whose start a subscription is in force (first > last if none)."""
    first_slot = F.greatest(periods.slot("started_at") + 1, F.lit(0))
    last_slot = F.least(periods.slot("ended_at"), F.lit(periods.size - 1))
    return first_slot, last_slot


def coalesce_end_time(as_of: datetime) -> Column:
    """Return `ended_at`, or `as_of` if it is null. Future end times are not capped."""
    return F.coalesce("ended_at", F.lit(to_utc(as_of)))


def churn_type(is_first: Column) -> Column:
    """Label a churn event as a first churn or a re-churn."""
    return F.when(is_first, FIRST_CHURN).otherwise(RE_CHURN)
