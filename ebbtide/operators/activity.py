"""Exact distinct counts per period, using bitmasks instead of a row per subscription and period.

The periods in which a condition holds for an account are stored as the bits of one integer. Subscriptions
are combined by bitwise OR before the shuffle, so each account takes one narrow row however many it has, and
the account count for a period is the sum of one bit. Ranges too long for one integer use a row per `block`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.lifecycle import has_active_status, in_force_slot_range
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.staging import get_cancellation_endings, of_customers
from ebbtide.periods import Periods

SLOTS_PER_BLOCK = 62


def with_slot_masks(
    df: DataFrame,
    periods: Periods,
    first_slot: Column,
    last_slot: Column,
    **measures: Column
) -> DataFrame:
    """Add `block` and, per measure, a bitmask of `first_slot` to `last_slot` that is null unless its condition holds.

    Rows with a reversed range are kept with null masks, so that their account still appears in the output.
    """
    ranges_df = df.withColumns({"first_slot": first_slot, "last_slot": last_slot})
    first_slot, last_slot = F.col("first_slot"), F.col("last_slot")
    if periods.size <= SLOTS_PER_BLOCK:
        blocks_df = ranges_df.withColumn("block", F.lit(0))
    else:
        block_ids = F.sequence(
            *((slot / SLOTS_PER_BLOCK).cast("int") for slot in (first_slot, last_slot))
        )
        blocks_df = ranges_df.withColumn(
            "block",
            F.explode(
                F.when(first_slot <= last_slot, block_ids).otherwise(F.array(F.lit(0)))
            ),
        )
    offset = F.col("block") * SLOTS_PER_BLOCK
    start_bit = F.greatest(first_slot - offset, F.lit(0))
    end_bit = F.least(last_slot - offset + 1, F.lit(SLOTS_PER_BLOCK))
    masked_df = blocks_df.withColumn(
        "mask",
        F.when(start_bit < end_bit, _power_of_two(end_bit) - _power_of_two(start_bit)),
    )
    masks = [
        F.when(condition, F.col("mask")).alias(name)
        for name, condition in measures.items()
    ]
    return masked_df.select(*df.columns, "block", *masks)


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)


def subtract_mask(mask: str, other: str) -> Column:
    """Return the bits set in `mask` but not in `other`."""
    return F.col(mask).bitwiseAND(F.bitwise_not(F.zeroifnull(other)))


def has_slot(mask: str, slot: int) -> Column:
    """Check whether the bit for `slot` is set in `mask`."""
    block, bit = divmod(slot, SLOTS_PER_BLOCK)
    return (F.col("block") == block) & (F.getbit(mask, F.lit(bit)) == 1)


def explode_slots(masks: DataFrame, periods: Periods) -> DataFrame:
    """Explode each row into one row per `slot` of its block, with the corresponding `bit` index."""
    offset = F.col("block") * SLOTS_PER_BLOCK
    bits = F.sequence(
        F.lit(0), F.least(periods.size - offset, F.lit(SLOTS_PER_BLOCK)) - 1
    )
    return masks.withColumn("bit", F.explode(bits)).withColumn(
        "slot", offset + F.col("bit")
    )


def merge(
    masks: DataFrame,
    periods: Periods,
    key: str,
    measures: Sequence[str],
    *extra: Column
) -> DataFrame:
    """Combine masks by bitwise OR into one row per `key` and block, with any `extra` aggregates."""
    # Grouping by a literal leaves the rows partitioned by the key alone, so a later join on it needs no reshuffle.
    block = F.lit(0).alias("block") if periods.size <= SLOTS_PER_BLOCK else "block"
    return masks.groupBy(key, block).agg(
        *(F.bit_or(name).alias(name) for name in measures), *extra
    )


def build_subscription_masks(billing: Billing, periods: Periods) -> DataFrame:
    """Build masks of the period starts at which each subscription is `in_force` (in any status) and `active`."""
    first_slot, last_slot = in_force_slot_range(periods)
    return with_slot_masks(
        billing.subscriptions,
        periods,
        first_slot,
        last_slot,
        in_force=F.lit(True),
        active=has_active_status(billing.rules),
    )


def build_cancellation_masks(cancellations: DataFrame, periods: Periods) -> DataFrame:
    """Set each cancellation's end period in the `cancelled` mask and, unless it is a plan change, in `churned`."""
    slot = periods.slot("ended_at")
    first_slot = F.greatest(slot, F.lit(0))
    last_slot = F.least(slot, F.lit(periods.size - 1))
    return with_slot_masks(
        cancellations,
        periods,
        first_slot,
        last_slot,
        cancelled=F.lit(True),
        churned=~F.col("is_plan_change_end"),
    )


def build_account_masks(billing: Billing, periods: Periods) -> DataFrame:
    """Build four masks for each account that has subscriptions, including internal accounts.

    `in_force` and `active` mark the period starts at which any of its subscriptions is in that state.
    `cancelled` marks the periods with any cancellation, and `churned` does the same excluding plan changes.
    """
    cancellation_masks = build_cancellation_masks(
        get_cancellation_endings(billing, periods), periods
    )
    all_masks = union_by_name(
        [build_subscription_masks(billing, periods), cancellation_masks]
    )
    return merge(
        all_masks, periods, "account_id", ["in_force", "active", "cancelled", "churned"]
    )


def build_customer_masks(billing: Billing, periods: Periods) -> DataFrame:
    """Return the output of `build_account_masks`, filtered to customer accounts."""
    return of_customers(build_account_masks(billing, periods), billing)


def count_by_period(
    masks: DataFrame, periods: Periods, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each non-empty `by` group and `period`, count the rows with that period's bit set in each measure."""
    # Masks have low cardinality, so pre-aggregate them before exploding their bits.
    mask_counts = masks.groupBy(*by, "block", *measures).count()
    bit_sums = [
        F.sum(F.getbit(name, "bit") * F.col("count")).alias(name) for name in measures
    ]
    slot_counts = (
        explode_slots(mask_counts, periods)
        .groupBy(*by, "slot")
        .agg(F.struct(*bit_sums).alias("counts"))
    )
    # Each map has at most one entry per period, so it stays small. Looking up every slot zero-fills missing blocks.
    return (
        slot_counts.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias(
                "by_slot"
            )
        )
        .filter(F.size("by_slot") > 0)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(periods.size - 1))))
        .select(
            *by,
            periods.day(F.col("slot")).alias("period"),
            *(
                F.coalesce(F.col("by_slot")[F.col("slot")][name], F.lit(0)).alias(name)
                for name in measures
            ),
        )
    )
