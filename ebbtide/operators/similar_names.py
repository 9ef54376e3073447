"""Fuzzy matching of company names at edit distance 1: one insertion, deletion or substitution.

Two distinct names are at edit distance 1 if and only if they share a prefix and suffix around a gap of
one character in one name and at most one in the other. Grouping by this deletion key finds every match,
with no false positives apart from hash collisions. Group size is bounded by the size of the alphabet.

Generating every deletion key would multiply the row count by the name length. As a blocking step, names
are first split into a few chunks, and only chunks whose prefix and suffix match another name's are expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.functions.names import name_key
from ebbtide.operators.skew import skew_aware_join
from ebbtide.operators.staging import customers
from ebbtide.session import materialize

# Shorter name keys produce too many coincidental matches at edit distance 1.
MIN_KEY_LENGTH = 12
MIN_CHUNK_LENGTH = 8


def find_similar_names(billing: Billing) -> DataFrame:
    """Return all pairs of customer name keys at edit distance 1, with the lowest account id for each key."""
    grouped_by_key = customers(billing).groupBy(
        name_key("company_name").alias("name_key")
    )
    name_keys = materialize(grouped_by_key.agg(F.min("account_id").alias("account_id")))
    name_keys = name_keys.filter(F.length("name_key") >= MIN_KEY_LENGTH)
    # Match each key twice: as a full-length name (0), and as a longer name with one character deleted (1).
    variants = name_keys.withColumn("lacking", F.explode(F.lit([0, 1])))
    deletion_keys = _generate_deletion_keys(
        _filter_candidate_chunks(_split_into_chunks(variants))
    )
    pairs = (
        deletion_keys.groupBy("surroundings")
        .agg(F.collect_set("account_id").alias("accounts"))
        .filter(F.size("accounts") > 1)
        .withColumn("account_id_1", F.explode("accounts"))
        .select("account_id_1", F.explode("accounts").alias("account_id_2"))
        .filter(F.col("account_id_1") < F.col("account_id_2"))
        .distinct()
    )
    for side in (1, 2):
        pairs = pairs.join(
            name_keys.toDF(f"name_key_{side}", f"account_id_{side}"),
            f"account_id_{side}",
        )
    # Deletion keys are hashed, so verify the edit distance to rule out collisions.
    verified_pairs = pairs.filter(
        F.levenshtein("name_key_1", "name_key_2", threshold=1) == 1
    )
    return verified_pairs.select(
        "account_id_1", "account_id_2", "name_key_1", "name_key_2"
    )


def _split_around_substring(
    col_name: str, start: Column, length: Column
) -> tuple[Column, Column, Column]:
    """Split a string column into (prefix, substring, suffix); `start` is zero-based."""
    return (
        F.substr(col_name, F.lit(1), start),
        F.substr(col_name, start + 1, length),
        F.substr(col_name, start + length + 1),
    )


def _split_into_chunks(variants: DataFrame) -> DataFrame:
    """Split each name key into chunks, with boundaries based on its length including any deleted character."""
    full_length = F.length("name_key") + F.col("lacking")
    chunk_size = F.greatest(
        F.ceil(F.sqrt(full_length)).cast("int"), F.lit(MIN_CHUNK_LENGTH)
    )
    start = F.col("start")
    prefix, chunk, suffix = _split_around_substring(
        "name_key", start, F.least(chunk_size, full_length - start) - F.col("lacking")
    )
    blocking_key = F.xxhash64(full_length, start, prefix, suffix)
    return variants.withColumn(
        "start", F.explode(F.sequence(F.lit(0), full_length - 1, chunk_size))
    ).select(
        "account_id",
        "lacking",
        chunk.alias("chunk"),
        blocking_key.alias("surroundings"),
    )


def _filter_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep chunks whose blocking key is shared by multiple names, including at least one full-length variant."""
    shared_keys = (
        chunks.groupBy("surroundings")
        .agg(F.count("*").alias("names"), F.min("lacking").alias("least_lacking"))
        .filter((F.col("names") > 1) & (F.col("least_lacking") == 0))
    )
    return skew_aware_join(chunks, shared_keys, ["surroundings"], "left_semi")


def _generate_deletion_keys(chunks: DataFrame) -> DataFrame:
    """Generate a hashed deletion key per character of a chunk, or per insertion point if a character is missing."""
    start = F.col("start")
    prefix, _, suffix = _split_around_substring("chunk", start, 1 - F.col("lacking"))
    positions = F.sequence(F.lit(0), F.length("chunk") + F.col("lacking") - 1)
    return chunks.withColumn("start", F.explode(positions)).select(
        "account_id",
        F.xxhash64("surroundings", start, prefix, suffix).alias("surroundings"),
    )
