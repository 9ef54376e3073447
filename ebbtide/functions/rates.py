"""Percentages in decimal arithmetic: 23 of 160 is 14.38, where doubles would give 14.37.

Results are decimals so they can be averaged or subtracted exactly. Reports cast them to
double as the final step.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def exact(value: Column | str) -> Column:
    """Cast a count, amount or already rounded rate to a decimal with scale 2."""
    return (F.col(value) if isinstance(value, str) else value).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide to 18 decimal places, returning null if `denominator` is null or 0."""
    return F.try_divide(exact(numerator), exact(denominator))


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return `100 * numerator / denominator`, rounded half up to match the published marts."""
    return F.round(safe_divide(numerator, denominator), places + 2) * 100


def percent_half_even(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return `100 * numerator / denominator`, rounded half to even to match the dashboard."""
    return F.bround(safe_divide(numerator, denominator), places + 2) * 100


def mean_of_rounded_rates(
    rate: Column | str, window_spec: WindowSpec | None = None
) -> Column:
    """Average the non-null rounded rates over a group or window, rounding half to even."""
    total, count = F.sum(exact(rate)), F.count(rate)
    if window_spec is not None:
        total = total.over(window_spec)
        count = count.over(window_spec)
    return F.bround(safe_divide(total, count), 2)


def mean_of_unrounded_rates(
    numerator: str, denominator: str, window_spec: WindowSpec
) -> Column:
    """Average the unrounded percentages of two count columns over a window, rounding half up.

    Ratios are computed to 24 decimal places and their sum is rounded to 21, so that repeating decimals
    which add up to an exact half are still rounded as a tie.
    """
    ratio = F.try_divide(
        F.col(numerator).cast("decimal(14,0)"), F.col(denominator).cast("decimal(23,0)")
    )
    total = F.sum(ratio).over(window_spec).cast("decimal(35,21)")
    return F.round(F.try_divide(total, F.count(ratio).over(window_spec)), 4) * 100
