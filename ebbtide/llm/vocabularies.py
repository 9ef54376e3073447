"""Tokenizers that map tokens to character offsets, loaded from three common vocabulary file formats.

The file is read on the driver. Its contents are sent to the executors, which build the encoder lazily.
These tokenizers never add special tokens, and treat special token strings in the input as ordinary text.
"""

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from ebbtide.llm.words import counts_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default vocabulary. Matching whitespace in blocks gives the same splits with less stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{128}(?=\s\s))*\s+(?!\S)|\s"


class Tokenizer(Protocol):
    """The tokenizer interface required for token counting."""

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character offset, in order. Tokens that split a character all include it."""


class TiktokenTokenizer:
    """Byte-level BPE tokenizer using the ranks in a `.tiktoken` file. The format does not store the split `pattern`."""

    def __init__(self, path: str | Path, pattern: str = SPLIT_PATTERN):
        lines = Path(path).read_bytes().splitlines()
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.pattern = pattern
        self.token_bytes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.token_bytes[list(self.ranks.values())] = list(map(len, self.ranks))

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ebbtide",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = counts_to_offsets(
            self.token_bytes[self.encoding.encode_to_numpy(text, disallowed_special=())]
        )
        byte_to_char = np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 2) - 1
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]


class HuggingFaceTokenizer:
    """Tokenizer loaded from a Hugging Face `tokenizers` `.json` file, with truncation and padding disabled."""

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def encoding(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _to_inclusive_spans(
            self.encoding.encode(text, add_special_tokens=False).offsets, text
        )


class SentencePieceTokenizer:
    """Tokenizer loaded from a SentencePiece `.model` file."""

    def __init__(self, path: str | Path):
        self.model = Path(path).read_bytes()

    @cached_property
    def encoding(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _to_inclusive_spans(
            self.encoding.encode(text, out_type="offset_mapping")["offsets"], text
        )


TOKENIZERS_BY_SUFFIX = {
    ".tiktoken": TiktokenTokenizer,
    ".json": HuggingFaceTokenizer,
    ".model": SentencePieceTokenizer,
}


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load the tokenizer at `path`, defaulting to `DEFAULT_VOCABULARY` in the `$TOKENIZER_DIR` directory.

    Raises:
        ValueError: The file suffix is not in `TOKENIZERS_BY_SUFFIX`.
    """
    vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if vocab_path.suffix not in TOKENIZERS_BY_SUFFIX:
        raise ValueError(
            f"A vocabulary file must end in one of {', '.join(TOKENIZERS_BY_SUFFIX)}"
        )
    return TOKENIZERS_BY_SUFFIX[vocab_path.suffix](vocab_path)


def _to_inclusive_spans(
    offsets: Sequence[tuple[int, int]], text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert half-open offsets to the `character_spans` format. An empty span maps to the character at its position."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    first_chars = np.minimum(starts, max(len(text) - 1, 0))
    return first_chars, np.maximum(ends - 1, first_chars)
