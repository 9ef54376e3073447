"""Small test corpora. All texts, names and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

TEXT_SCHEMA = "doc_id long, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "row_number",
    "node",
    "component",
    "label",
    "count",
    "slice",
    "rank",
    "term",
    "items",
    "spans",
    "passages",
    "N_WORDS",
    "toxicity",
    "quality",
    "sections",
    "target",
    "copies",
    "kept",
    "payload",
    "odd.`name`",
)


def random_text(n_words: int, seed: object) -> str:
    """Generate random text in which word bigrams rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "pu", "rä", "so", "ti"], k=3))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with ids starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each of the `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_other_columns_preserved(
    result_df: DataFrame, replaced_cols: Sequence[str] = ()
) -> None:
    """Assert that column names are unique and `CONFLICTING_COLUMN_NAMES` not in `replaced_cols` still hold 'mine'."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    first_row = result_df.first()
    assert all(
        first_row[name] == "mine"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_cols
    )


def collect_sorted_by_id(result_df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect `result_df` as dictionaries, sorted by `id_col` with nulls last."""
    return result_df.toArrow().sort_by(id_col).to_pylist()
