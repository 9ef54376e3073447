"""Parser for subscription exports from other billing systems, delivered as unquoted CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import STATUSES
from ebbtide.sources.schemas import SUBSCRIPTIONS_SCHEMA

HEADER = ",".join(SUBSCRIPTIONS_SCHEMA.names)

_IDS_PATTERN = r"\A([0-9]{1,18},){3}"
_DATE_PATTERN = r"(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](0[0-9]|1[0-5])(:[0-5][0-9])?"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into an `outcome` and six typed subscription columns, which are null unless it is 'loaded'.

    The other outcomes, in order of precedence, are 'header', 'field_count', 'bad_id', 'bad_status'
    and 'bad_time'. Whitespace is not trimmed, and malformed lines never fail the job.
    """
    raw_fields = {
        name: F.get("fields", position)
        for position, name in enumerate(SUBSCRIPTIONS_SCHEMA.names)
    }
    typed_columns = {
        **{
            name: raw_fields[name].try_cast("long")
            for name in ("subscription_id", "account_id", "plan_id")
        },
        "status": raw_fields["status"],
        **{
            name: _parse_timestamp(raw_fields[name])
            for name in ("started_at", "ended_at")
        },
    }
    outcome = (
        F.when(F.col("line") == HEADER, "header")
        .when(
            F.col("line").isNull() | (F.size("fields") != len(raw_fields)),
            "field_count",
        )
        .when(~F.col("line").rlike(_IDS_PATTERN), "bad_id")
        .when(~F.col("status").isin(*STATUSES), "bad_status")
        .when(
            F.col("started_at").isNull()
            | (F.col("ended_at").isNull() & (raw_fields["ended_at"] != "")),
            "bad_time",
        )
        .otherwise("loaded")
    )
    output_columns = [
        F.when(F.col("outcome") == "loaded", F.col(name)).alias(name)
        for name in typed_columns
    ]
    return (
        lines_df.withColumn("fields", F.split("line", ","))
        .withColumns(typed_columns)
        .withColumn("outcome", outcome)
        .select(*lines_df.columns, "outcome", *output_columns)
    )


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp such as '2025-03-04 10:02:08.83576+05:30', or return null. The cast rejects invalid dates."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp_ltz"),
    )
