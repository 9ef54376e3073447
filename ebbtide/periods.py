"""Reporting ranges of consecutive UTC months or days."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.times import date_literal, timestamp_literal, utc_date

# Lookback windows of the standard reports in months, including the current month.
TREND_MONTHS = 12
SEGMENT_MONTHS = 6


def to_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC. Naive datetimes are ambiguous and raise `ValueError`."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(timezone.utc)


@dataclass(frozen=True)
class Periods(ABC):
    """A range of `size` consecutive periods starting on `first_day`. A slot is a period's zero-based index."""

    first_day: date
    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("A report needs at least one period")

    @abstractmethod
    def start_of(self, slot: int) -> datetime:
        """Return the start timestamp of a slot, which may be outside the range."""

    @abstractmethod
    def slot(self, timestamp_col: str) -> Column:
        """Map a timestamp column to its slot, which is negative or at least `size` outside the range."""

    @abstractmethod
    def day(self, slot: Column) -> Column:
        """Return the first day of a slot."""

    @property
    def start(self) -> datetime:
        """The inclusive start of the range."""
        return self.start_of(0)

    @property
    def end(self) -> datetime:
        """The exclusive end of the range."""
        return self.start_of(self.size)

    def starts(self) -> list[datetime]:
        """Return the start timestamp of every period."""
        return [self.start_of(slot) for slot in range(self.size)]

    def contain(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column is in the range, using bounds that allow predicate pushdown."""
        return (F.col(timestamp_col) >= timestamp_literal(self.start)) & (
            F.col(timestamp_col) < timestamp_literal(self.end)
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine for SQL joins: one row per period with its start date and the next period's."""
        slot = F.col("id").cast("int")
        return spark.range(self.size).select(
            self.day(slot).alias("period_start"),
            self.day(slot + 1).alias("next_period_start"),
        )


class Months(Periods):
    """A range of consecutive calendar months."""

    @classmethod
    def between(cls, start_date: date, end_date: date) -> "Months":
        """Return the range from the month of `start_date` to the month of `end_date`, inclusive."""
        return cls(
            start_date.replace(day=1),
            _to_month_number(end_date) - _to_month_number(start_date) + 1,
        )

    @classmethod
    def trailing(cls, as_of: datetime, num_months: int = TREND_MONTHS) -> "Months":
        """Return the trailing `num_months` months, ending with the month of `as_of`."""
        return cls(
            _first_day_of_month(_to_month_number(to_utc(as_of)) - num_months + 1),
            num_months,
        )

    def start_of(self, slot: int) -> datetime:
        return _utc_midnight(
            _first_day_of_month(_to_month_number(self.first_day) + slot)
        )

    def slot(self, timestamp_col: str) -> Column:
        day = utc_date(timestamp_col)
        return F.year(day) * 12 + F.month(day) - (_to_month_number(self.first_day) + 1)

    def day(self, slot: Column) -> Column:
        return F.add_months(date_literal(self.first_day), slot)


class Days(Periods):
    """A range of consecutive days."""

    @classmethod
    def between(cls, start_date: date, end_date: date) -> "Days":
        """Return the range from `start_date` to `end_date`, inclusive."""
        return cls(start_date, (end_date - start_date).days + 1)

    def start_of(self, slot: int) -> datetime:
        return _utc_midnight(self.first_day + timedelta(days=slot))

    def slot(self, timestamp_col: str) -> Column:
        return F.datediff(utc_date(timestamp_col), date_literal(self.first_day))

    def day(self, slot: Column) -> Column:
        return F.date_add(date_literal(self.first_day), slot)


def _to_month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def _first_day_of_month(month_number: int) -> date:
    return date(month_number // 12, month_number % 12 + 1, 1)


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)
