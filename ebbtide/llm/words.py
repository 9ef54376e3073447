"""Vectorised tokenization, shingling and 64-bit hashing for a batch of texts.

Values for all texts are stored in one flat array, where `offsets[i]:offsets[i + 1]` is the segment for text i.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a `bytes.translate` table that sets bit i for the bytes that match pattern i."""
    return bytes(
        sum(
            1 << bit
            for bit, pattern in enumerate(patterns)
            if re.match(pattern, bytes([byte]))
        )
        for byte in range(256)
    )


# Byte classes for tokenization. Both treat every non-ASCII character as part of a word.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to each integer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    return np.arange(counts.sum()) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` in 8-byte chunks. `data` must have eight bytes of trailing padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_chunk_counts)
    offsets = 8 * ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[range_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(hashes, range_ids, splitmix64(chunks ^ splitmix64(offsets)))
    return splitmix64(hashes)


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, offsets)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, i.e. maximal runs of the bytes marked in `word_byte_table`.

    Attributes:
        data: The concatenated texts, each surrounded by newlines.
        origins: The byte offset of each text in `data`, plus the offset where the next text would start.
        starts, ends: The byte range of each word in `data`.
        bounds, counts: The word offsets and word count of each text.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.origins = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        in_word = self.classes(word_byte_table)
        self.starts, self.ends = (
            (1 + np.flatnonzero(in_word[1:] != in_word[:-1])).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def classes(self, table: bytes) -> np.ndarray:
        """Look up the class of each byte of `data` in `table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word after ASCII lowercasing. Words longer than `max_bytes` are hashed by their prefix."""
        if max_bytes is None:
            return hash_ranges(self.data.lower(), self.starts, self.ends)
        prefix_ends = np.minimum(self.ends, self.starts + max_bytes)
        return hash_ranges(self.data.lower(), self.starts, prefix_ends) + (
            prefix_ends < self.ends
        )

    def neighbours(self, values: np.ndarray, distance: int) -> np.ndarray:
        """For each word, return the value `distance` words ahead in the same text, or 0 if out of bounds."""
        indices = np.arange(len(values)) + distance
        in_bounds = (indices >= self.bounds[self.owners]) & (
            indices < self.bounds[self.owners + 1]
        )
        return np.roll(values, -distance) * in_bounds

    def characters(self, byte_offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets within the texts given by `text_ids`."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_char_starts = self.origins - np.searchsorted(
            continuation_offsets, self.origins
        )
        return (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_char_starts[text_ids]
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray, *details: np.ndarray
    ) -> list[list[tuple]]:
        """Convert the word ranges `first` to `last` to (start, end, *details) character spans, grouped by text."""
        text_ids = self.owners[first]
        starts, ends = self.characters(
            np.stack([self.starts[first], self.ends[last]]), text_ids
        )
        spans_by_text = [[] for _ in self.counts]
        for text_id, *span in zip(
            *(column.tolist() for column in (text_ids, starts, ends, *details))
        ):
            spans_by_text[text_id].append(tuple(span))
        return spans_by_text

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct hashes of `width`-word shingles, and their offsets.

        A text with fewer than `width` words yields a single shingle, or none if it has no words.
        """
        padded_starts = counts_to_offsets(self.counts + width)
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        padded[ranges(padded_starts[:-1], self.counts)] = self.hashes()
        rolling_hashes = padded[:-width].copy()
        for offset in range(1, width):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded[offset : offset - width]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return unique_per_segment(
            splitmix64(rolling_hashes[ranges(padded_starts[:-1], counts)]),
            counts_to_offsets(counts),
        )


class HashIndex:
    """An index over a fixed set of hashes. A prefilter on the leading bits skips the binary search for most misses."""

    TABLE_BITS = 20

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self.occupied = np.zeros(1 << self.TABLE_BITS, bool)
        self.occupied[self._slots(sorted_hashes)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the set, or -1 if it is absent."""
        indices = np.full(len(hashes), -1)
        candidates = np.flatnonzero(self.occupied[self._slots(hashes)])
        nearest = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        indices[candidates] = np.where(
            self.hashes[nearest] == hashes[candidates], nearest, -1
        )
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.TABLE_BITS).view(np.int64)
