"""Secret detection using regex patterns, plus a conditional random field (CRF) for secrets the patterns miss.

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, the surrounding words and
punctuation, and the file type. It is trained on a bounded sample of the corpus, with regex matches and injected
synthetic credentials labelled as secrets.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from ebbtide.llm.runtime import with_text_annotations, configure_session, text_or_empty
from ebbtide.llm.secret_examples import generate_hard_negative, generate_secret
from ebbtide.llm.spans import replace_spans
from ebbtide.llm.training import sample_by_hash
from ebbtide.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_byte_class_table,
    hash_ranges,
    splitmix64,
)

# Maps each kind to its regex and the minimum length of the value (the last capture group). Spans cover the full match.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_SPAN_KIND = "tagged"

FEATURE_BITS = 18
TRAINING_WINDOW = 16
CHARACTER_CLASSES = build_byte_class_table(
    rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[g-zG-Z\x80-\xFF]"
)
DIGIT, NOT_HEX = np.uint8(4), np.uint8(8)
CODE_SYMBOLS = build_byte_class_table(rb"[=:;_{}\[\]<>/\"]")
LINE_BREAKS = build_byte_class_table(rb"\n")


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by combining the regex patterns with a trained CRF `tagger`."""

    tagger: Crf

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add the columns `spans` (the `start`, `end` and `kind` of each secret) and `redacted_text`.

        Offsets are in code points, and spans are sorted by start, then by `PATTERNS` order. Every regex match
        produces a span, and the tagger adds spans of kind `tagged`. Texts are never truncated. Null text stays
        null, and null or empty text has no spans. Returns one row per input row and replaces existing columns of
        the same name.
        """
        broadcast_scanner = configure_session(docs.sparkSession).sparkContext.broadcast(
            self
        )
        schema = "spans array<struct<start: int, end: int, kind: string>>"
        with_spans = with_text_annotations(
            docs, schema, lambda texts: {"spans": broadcast_scanner.value.find(texts)}
        )
        redacted = replace_spans(
            F.col("text").cast("string"), F.col("spans"), lambda _: F.lit("[SECRET]")
        )
        return with_spans.withColumn("redacted_text", redacted)

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
        """Return the secret spans of each text, sorted by start offset."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        tags = self.tagger.decode(
            _features(words), np.diff(words.owners, prepend=-1) > 0
        )
        first_tokens = np.flatnonzero(
            (tags == BEGIN) | (tags == INSIDE) & (words.neighbours(tags, -1) == OUTSIDE)
        )
        last_tokens = np.flatnonzero(
            (tags != OUTSIDE) & (words.neighbours(tags, 1) != INSIDE)
        )
        combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.binary()), combined_pattern
        ).to_pylist()
        spans_per_text = []
        for text, may_match, tagged_spans in zip(
            texts, prefilter_mask, words.spans(first_tokens, last_tokens)
        ):
            matches = (
                _iter_pattern_matches(text.decode(errors="replace"))
                if may_match
                else ()
            )
            spans = [
                *((*match.span(), kind) for kind, match in matches),
                *((*span, TAGGER_SPAN_KIND) for span in tagged_spans),
            ]
            spans_per_text.append(sorted(spans, key=lambda span: span[0]))
        return spans_per_text


def fit_secret_scanner(
    docs: DataFrame, examples: int = 1500, seed: int = 0
) -> SecretScanner:
    """Train the tagger on at most `examples` texts from `docs`, injecting a secret and a hard negative into each.

    Three short token windows per text are collected to the driver. If `docs` has too few texts, or none, generated
    hard negatives serve as background text for the remaining examples.
    """

    def extract_windows(texts: list[bytes], bucket_ids: list[int]) -> dict:
        windows = [
            _build_training_windows(text, Random(f"{seed}/{bucket_id}"))
            for text, bucket_id in zip(texts, bucket_ids)
        ]
        return {"windows": [window.ravel() for window in windows]}

    sample = sample_by_hash(
        docs.select(text_or_empty().alias("text")), "text", 3 * examples
    )
    text_per_bucket = sample.groupBy(
        F.pmod(F.hash("text"), F.lit(examples)).alias("id")
    ).agg(F.min("text").alias("text"))
    background_texts = docs.sparkSession.range(examples).join(
        text_per_bucket, "id", "left"
    )
    window_table = (
        with_text_annotations(
            background_texts, "windows array<int>", extract_windows, F.col("id")
        )
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    windows = (
        pc.list_flatten(window_table["windows"])
        .to_numpy()
        .reshape(3 * examples, -1, TRAINING_WINDOW)
        .swapaxes(0, 1)
    )
    return SecretScanner(fit_crf(windows[1:], windows[0], 1 << FEATURE_BITS))


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


def _features(words: TokenizedTexts) -> np.ndarray:
    """Return the hashed feature indices of every token, with one row per feature template."""
    byte_classes = words.classes(CHARACTER_CLASSES)
    lengths = words.ends - words.starts
    class_mask = np.bitwise_or.reduceat(byte_classes, words.starts).astype(np.uint64)
    # Random strings switch between lowercase, uppercase and digits far more often than words and names do.
    is_transition = (byte_classes > 0) & np.diff(
        byte_classes & ~NOT_HEX, append=np.uint8(0)
    ).astype(bool)
    n_transitions = np.add.reduceat(is_transition, words.starts, dtype=int)
    char_pattern = class_mask + (_bucketize(n_transitions, 2, 3, 4, 6, 10) << 4)
    length_bucket = _bucketize(lengths, 2, 3, 4, 5, 6, 8, 12, 16, 20, 24, 32)
    shape = char_pattern + (length_bucket << 8)
    word_hash = words.hashes()
    # Hash up to four bytes of punctuation before and after each token, without crossing text boundaries.
    separator_start = np.maximum(
        words.neighbours(words.ends, -1), words.origins[words.owners]
    )
    separator_before = hash_ranges(
        words.data, np.maximum(separator_start, words.starts - 4), words.starts
    )
    separator_after = words.neighbours(separator_before, 1)
    previous_word = words.neighbours(word_hash, -1)
    previous_shape = words.neighbours(shape, -1)
    templates = [
        shape,
        char_pattern,
        length_bucket,
        word_hash,
        separator_before,
        separator_after,
        previous_word,
        previous_word + (class_mask & DIGIT),
        words.neighbours(word_hash, -2) + (class_mask & DIGIT),
        words.neighbours(word_hash, 1),
        separator_before + previous_shape,
        separator_before + char_pattern,
        separator_after + words.neighbours(shape, 1),
        (_classify_file_types(words)[words.owners] << 4) + class_mask,
    ]
    multipliers = splitmix64(np.arange(1, len(templates) + 1)) | 1
    feature_indices = [
        ((values + 1) * multiplier) >> (64 - FEATURE_BITS)
        for values, multiplier in zip(templates, multipliers)
    ]
    return np.stack(feature_indices).view(np.int64)


def _classify_file_types(words: TokenizedTexts) -> np.ndarray:
    """Classify each text by its code symbol density and average line length."""
    sizes = np.diff(words.origins)

    def count_occurrences(class_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(words.classes(class_table).view(bool)), words.origins
            )
        )

    symbols_per_thousand = 1000 * count_occurrences(CODE_SYMBOLS) // sizes
    avg_line_length = sizes // count_occurrences(LINE_BREAKS)
    return 4 * _bucketize(symbols_per_thousand, 20, 80) + _bucketize(
        avg_line_length, 40, 160
    )


def _bucketize(values: np.ndarray, *boundaries: int) -> np.ndarray:
    """Map each non-negative value to its bucket index, given ascending `boundaries` as inclusive lower bounds."""
    return (
        np.digitize(np.arange(boundaries[-1] + 1), boundaries)
        .astype(np.uint64)
        .take(values, mode="clip")
    )


def _build_training_windows(background_text: bytes, rng: Random) -> np.ndarray:
    """Inject a synthetic secret and a hard negative into the text, and extract three token windows.

    The windows surround the secret, the hard negative, and a regex match (or a random token if there is none).
    The first row of each window holds the tags, and the remaining rows hold the features.
    """
    # Latin-1 maps each byte to one character, so string offsets equal byte offsets.
    segments = background_text.decode("latin-1").split(" ")
    if len(TokenizedTexts([background_text], ALPHANUMERIC).starts) < TRAINING_WINDOW:
        segments += [generate_hard_negative(rng) for _ in range(TRAINING_WINDOW)]
    negative_idx, secret_idx = sorted(
        rng.randrange(len(segments) + 1) for _ in range(2)
    )
    prefix, secret, suffix = generate_secret(rng)
    negative_start = len(" ".join(segments[:negative_idx]))
    segments.insert(negative_idx, generate_hard_negative(rng))
    left_context = " ".join(segments[: secret_idx + 1]) + rng.choice(" \n") + prefix
    text = (
        left_context
        + secret
        + suffix
        + rng.choice([" ", "\n", ", ", ". "])
        + " ".join(segments[secret_idx + 1 :])
    )

    words = TokenizedTexts([text.encode("latin-1")], ALPHANUMERIC)
    starts = words.starts - words.origins[0]
    ends = words.ends - words.origins[0]
    tags = np.full(len(starts), OUTSIDE)
    secret_range = range(len(left_context), len(left_context) + len(secret))
    match_spans = [
        match.span(match.lastindex)
        for _, match in _iter_pattern_matches(text)
        if match.start(match.lastindex) not in secret_range
    ]
    for start, end in [*match_spans, (secret_range.start, secret_range.stop)]:
        token_indices = np.arange(
            ends.searchsorted(start, "right"), starts.searchsorted(end)
        )
        tags[token_indices], tags[token_indices[:1]] = INSIDE, BEGIN
    tags_and_features = np.vstack([tags, _features(words)]).astype(np.int32)
    target_tokens = starts.searchsorted(
        [
            secret_range.start,
            negative_start,
            match_spans[0][0] if match_spans else rng.randrange(len(text)),
        ]
    )
    window_starts = np.clip(
        target_tokens - TRAINING_WINDOW // 3, 0, len(tags) - TRAINING_WINDOW
    )
    return np.stack(
        [
            tags_and_features[:, window_start : window_start + TRAINING_WINDOW]
            for window_start in window_starts
        ]
    )
