"""Per-document and per-section token counts, computed by tokenizing each full text once.

Tokenizing sections separately would count tokens that a model never sees, since tokens merge across boundaries.
Instead, each token is mapped to its character span, and an attribution rule assigns it to a section.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.rows import row
from ebbtide.llm.runtime import with_text_annotations, configure_session
from ebbtide.llm.vocabularies import Tokenizer
from ebbtide.llm.words import counts_to_offsets

# Each rule maps a token's first and last character offsets to the offset that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last + 1) // 2,
    "last": lambda first, last: last,
}
SECTION_FIELDS = ["name", "start", "end", "n_tokens"]
TOKEN_COUNTS_SCHEMA = """
    n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>
"""


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add `n_tokens` and a `sections` array of `name`, `start`, `end` and `n_tokens` to each document.

    `n_crossing` counts tokens that cross a section boundary, and `n_outside` counts tokens not assigned to any
    section. Texts are never truncated; null and empty texts have no tokens. Returns one row per input row and
    overwrites existing columns with the same names as the output columns.

    Args:
        sections: An array of `name`, `start` and exclusive `end` in code points. Sections may overlap or leave
            gaps; a null bound defaults to the start or end of the text, and null elements are skipped. If the
            array is null or omitted, each line is a section, including its line break.
        rule: Whether a token is assigned to the section of its `first`, `middle` or `last` character. `middle`
            picks the section containing most of the token, with ties going to the later section.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    broadcast_tokenizer = configure_session(docs.sparkSession).sparkContext.broadcast(
        tokenizer
    )

    def count_chunk(
        texts: list[bytes], chunk_sections: list[list[dict] | None]
    ) -> dict:
        decoded_texts = (text.decode(errors="replace") for text in texts)
        results = [
            _assign_tokens_to_sections(
                text, doc_sections, broadcast_tokenizer.value, rule
            )
            for text, doc_sections in zip(decoded_texts, chunk_sections)
        ]
        n_tokens, n_crossing, n_outside, *fields = zip(*results)
        flat_sections = pa.StructArray.from_arrays(
            [np.concatenate(field) for field in fields], SECTION_FIELDS
        )
        sections_by_doc = pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, fields[0]))), flat_sections
        )
        return {
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "n_outside": n_outside,
            "sections": sections_by_doc,
        }

    return with_text_annotations(
        docs,
        TOKEN_COUNTS_SCHEMA,
        count_chunk,
        F.lit(None).cast("string") if sections is None else sections,
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate `fields`, treating nulls as empty, and return the text and an array with each field's section."""
    values = [F.coalesce(value, F.lit("")) for value in fields.values()]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(row(name=name, start=start, end=start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _get_section_intervals(
    text: str, sections: list[dict] | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the names, starts and ends of `sections`, defaulting to the lines of `text`."""
    if sections is None:
        boundaries = np.unique(
            np.minimum(
                counts_to_offsets([len(line) + 1 for line in text.split("\n")]),
                len(text),
            )
        )
        return (
            np.full(len(boundaries) - 1, "line", object),
            boundaries[:-1],
            boundaries[1:],
        )
    sections = list(filter(None, sections))
    starts = np.array([section["start"] or 0 for section in sections], np.int64)
    ends = np.array(
        [
            len(text) if section["end"] is None else section["end"]
            for section in sections
        ],
        np.int64,
    )
    return (
        np.array([section["name"] for section in sections], object),
        starts,
        np.maximum(starts, ends),
    )


def _assign_tokens_to_sections(
    text: str, sections: list[dict] | None, tokenizer: Tokenizer, rule: str
) -> tuple:
    """Range-join tokens to sections by binary search over the sorted token offsets, and return the counts."""
    first_chars, last_chars = tokenizer.character_spans(text)
    names, starts, ends = _get_section_intervals(text, sections)
    anchor_offsets = ATTRIBUTION_RULES[rule](first_chars, last_chars)
    from_token = anchor_offsets.searchsorted(starts)
    to_token = anchor_offsets.searchsorted(ends)
    boundaries = np.concatenate([starts, ends])
    n_crossing = len(
        set(
            last_chars.searchsorted(boundaries)[
                first_chars.searchsorted(boundaries)
                > last_chars.searchsorted(boundaries)
            ].tolist()
        )
    )
    order = from_token.argsort()
    running_max_end = np.maximum.accumulate(np.concatenate([[0], to_token[order]]))
    n_inside = (
        running_max_end[1:] - np.maximum(running_max_end[:-1], from_token[order])
    ).sum()
    return (
        len(first_chars),
        n_crossing,
        len(first_chars) - n_inside,
        names,
        starts,
        ends,
        to_token - from_token,
    )
