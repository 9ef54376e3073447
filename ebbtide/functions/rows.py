"""Expressions that explode one row into several."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_rows(*rows: Column) -> Column:
    """Emit one output row for each struct in `rows`."""
    return F.inline(F.array(*rows))


def explode_booleans() -> Column:
    """Emit each row twice, flagged true and false, so that two cases can be computed in a single pass."""
    return F.explode(F.lit([True, False]))
