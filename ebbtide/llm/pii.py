"""Sanitising personal data, and the words that would give it away, with built-in functions only.

Patterns find the protected entities. Masking them is not enough if another word occurs almost only with
one of them. A term's disclosure is the share of an entity's information content that it reveals,
PMI(entity; term) / IC(entity), estimated from counts of documents in the whole corpus (Sanchez and Batet,
"C-sanitized", 2016). A term that reveals too much is cut down to its stem if that is safe, or else removed.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.runtime import store, flatten_struct
from ebbtide.llm.spans import find_matches, find_span_gaps, bind_once, replace_spans
from ebbtide.operators.skew import skew_aware_join
from ebbtide.session import apply_default_settings

WORD = r"[\p{L}\p{M}]+"
STEM_LETTERS = 3
# Spark map lookups are linear scans, so each document's terms to redact are hashed into this many small maps.
TERM_BUCKETS = 256


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19),
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0,
    )


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class EntityRecognizer(NamedTuple):
    """Detects matches of `pattern` that pass `is_valid`. Texts not matching the cheaper `hint` regex are skipped."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normalise: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and avoid stack overflows.
ENTITY_KINDS = {
    "email": EntityRecognizer(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": EntityRecognizer(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ip,
        lambda value: value,
    ),
    "card": EntityRecognizer(
        "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    "phone": EntityRecognizer(
        r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone, _extract_digits
    ),
}


def redact_pii(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Add the `spans` to redact, each with `start`, `end`, `kind` and `replacement`, and the `sanitised_text`.

    Span offsets are in code points. Spans are sorted by start, then in `ENTITY_KINDS` order. Entities are replaced
    with a placeholder for their kind, and overlapping ones are merged. Disclosing terms have the kind `generalised`
    or `removed`, and are redacted throughout the documents that mention their entity. A document without entities
    is unchanged. There is no minimum document frequency: counts cannot distinguish a unique name from any other
    unique word, so both are redacted.

    Texts are never truncated. A null text stays null and, like an empty text, has no spans. Each row, including
    duplicates, counts as a document and produces one output row. Existing columns with the same names as the new
    ones are replaced.

    Args:
        max_disclosure: Terms at or above this disclosure are redacted. At 1, a term identifies the entity with certainty.
    """
    apply_default_settings(docs.sparkSession)
    text = F.col("row.text").cast("string")
    annotated_df = docs.select(F.struct("*").alias("row")).withColumn(
        "spans", F.explode(F.array(_find_entity_spans(text)))
    )
    pii_docs_df = store(
        annotated_df.filter(F.size("spans") > 0).withColumn(
            "row_number", F.monotonically_increasing_id()
        )
    )
    disclosing_df = _find_disclosing_terms(docs, pii_docs_df, text, max_disclosure)
    with_maps_df = pii_docs_df.join(
        store(_build_redaction_maps(disclosing_df)), "row_number", "left"
    )
    all_spans = F.sort_array(
        F.concat("spans", _find_term_spans(text, F.col("spans"), F.col("hidden")))
    )
    with_spans_df = with_maps_df.select(
        "row",
        F.when(F.isnull("hidden"), F.col("spans")).otherwise(all_spans).alias("spans"),
    )
    result_df = with_spans_df.union(
        annotated_df.filter(F.size("spans") == 0)
    ).withColumns(
        {
            "sanitised_text": replace_spans(
                text, F.col("spans"), lambda span: span["replacement"]
            ),
            "spans": F.transform(
                "spans", lambda span: span.dropFields("precedence", "entity")
            ),
        }
    )
    return flatten_struct(result_df, "row", "spans", "sanitised_text")


def _make_span(
    start: Column,
    precedence: int,
    end: Column,
    kind: Column,
    replacement: Column,
    entity: Column,
) -> Column:
    fields = dict(
        start=start,
        precedence=F.lit(precedence),
        end=end,
        kind=kind,
        replacement=replacement,
        entity=entity,
    )
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_entity_spans(text: Column) -> Column:
    """Return the sorted spans of entity mentions. `entity` is a hash of the normalized value, never the raw value."""

    def find_mentions(precedence: int, name: str, kind: EntityRecognizer) -> Column:
        def to_span(match: Column) -> Column:
            entity = F.xxhash64(F.lit(name), kind.normalise(match["value"]))
            return _make_span(
                match["start"],
                precedence,
                match["end"],
                F.lit(name),
                F.lit(f"[{name.upper()}]"),
                entity,
            )

        valid_matches = F.filter(
            find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return F.when(
            text.rlike(kind.hint), F.transform(valid_matches, to_span)
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                find_mentions(precedence, *entry)
                for precedence, entry in enumerate(ENTITY_KINDS.items())
            )
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _extract_entity_mentions(pii_docs_df: DataFrame) -> DataFrame:
    """Return each `entity` in each `row_number`, with the entity's document frequency as `with_entity`.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one representative
    is kept. This avoids a cross product of entities and terms in documents such as address lists.
    """
    mentions_df = pii_docs_df.select(
        "row_number", F.explode(F.array_distinct("spans.entity")).alias("entity")
    )
    doc_set_hash = F.bit_xor(F.xxhash64("row_number")).alias("holders")
    entities_df = mentions_df.groupBy("entity").agg(
        F.count("*").alias("with_entity"), doc_set_hash
    )
    representatives_df = entities_df.groupBy("with_entity", "holders").agg(
        F.min("entity").alias("entity")
    )
    return mentions_df.join(representatives_df.drop("holders"), "entity")


def _find_disclosing_terms(
    docs: DataFrame, pii_docs_df: DataFrame, text: Column, max_disclosure: float
) -> DataFrame:
    """Return each `term` per `row_number` that discloses one of the document's entities, with a `stem_is_safe` flag."""
    information_content = F.log(docs.count() / F.col("with_entity"))

    def is_disclosing(joint_freq_col: str, term_freq_col: str) -> Column:
        residual_information = F.log(
            F.greatest(term_freq_col, joint_freq_col) / F.col(joint_freq_col)
        )
        return (information_content > 0) & (
            information_content - residual_information
            >= max_disclosure * information_content
        )

    def explode_distinct(terms: Column) -> Column:
        return F.explode(F.array_distinct(terms)).alias("term")

    # An entity can start or end inside a word. The remaining fragment also counts as a term of the document.
    gap_terms = F.flatten(
        F.transform(
            find_span_gaps(text, F.col("spans")),
            lambda gap: _extract_terms(gap["value"]),
        )
    )
    fragments_df = pii_docs_df.select(
        explode_distinct(F.array_except(gap_terms, _extract_terms(text)))
    )
    corpus_terms_df = docs.select(
        explode_distinct(_extract_terms(F.col("text")))
    ).union(fragments_df)
    term_freqs_df = store(
        corpus_terms_df.groupBy("term").agg(F.count("*").alias("with_term"))
    )
    stem = F.left("term", F.lit(STEM_LETTERS)).alias("stem")
    stem_freqs_df = term_freqs_df.groupBy(stem).agg(
        F.max("with_term").alias("with_stem")
    )

    doc_terms_df = pii_docs_df.select(
        "row_number", explode_distinct(F.concat(gap_terms, _extract_terms(text)))
    ).join(term_freqs_df, "term")
    # Prune pairs where the term is too common to disclose the entity even if it occurs in all of the entity's documents.
    can_disclose = is_disclosing("with_entity", "with_term")
    candidates_df = store(
        doc_terms_df.join(
            store(_extract_entity_mentions(pii_docs_df)), "row_number"
        ).filter(can_disclose)
    )
    pairs_df = candidates_df.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("with_both")
    )
    disclosing_df = skew_aware_join(
        pairs_df.filter(is_disclosing("with_both", "with_term")).select("*", stem),
        stem_freqs_df,
        ["stem"],
        "inner",
    )
    # Assume the worst case: a stem is only as frequent as its most frequent term and occurs in all of the entity's documents.
    stem_safety_df = store(
        disclosing_df.select(
            "entity",
            "term",
            (~is_disclosing("with_entity", "with_stem")).alias("stem_is_safe"),
        )
    )
    by_term = candidates_df.join(stem_safety_df, ["entity", "term"]).groupBy(
        "row_number", "term"
    )
    return by_term.agg(F.bool_and("stem_is_safe").alias("stem_is_safe"))


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


def _build_redaction_maps(disclosing_df: DataFrame) -> DataFrame:
    """Build the nested map `hidden` (bucket -> term -> `stem_is_safe`) for each `row_number`."""

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    by_bucket = disclosing_df.groupBy(
        "row_number", _term_bucket(F.col("term")).alias("bucket")
    )
    bucket_maps_df = by_bucket.agg(collect_map("term", "stem_is_safe").alias("terms"))
    return bucket_maps_df.groupBy("row_number").agg(
        collect_map("bucket", "terms").alias("hidden")
    )


def _find_term_spans(
    text: Column, entity_spans: Column, redaction_map: Column
) -> Column:
    """Return the spans of the terms in `redaction_map` outside entities. The map says whether each stem is safe."""

    def lookup_stem_safety(word: Column) -> Column:
        term = F.lower(word["value"])
        return redaction_map[_term_bucket(term)][term]

    def find_spans_in_gap(gap: Column) -> Column:
        def to_span(word: Column) -> Column:
            stem_is_safe = lookup_stem_safety(word)
            kind = F.when(stem_is_safe, "generalised").otherwise("removed")
            replacement = F.when(
                stem_is_safe,
                F.concat(F.left(word["value"], F.lit(STEM_LETTERS)), F.lit("*")),
            ).otherwise("")
            return _make_span(
                gap["start"] + word["start"],
                0,
                gap["start"] + word["end"],
                kind,
                replacement,
                F.lit(None),
            )

        words = find_matches(gap["value"], WORD)
        return F.transform(
            F.filter(words, lambda word: lookup_stem_safety(word).isNotNull()), to_span
        )

    return F.flatten(F.transform(find_span_gaps(text, entity_spans), find_spans_in_gap))
