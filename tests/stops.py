"""Fault injection that simulates a cluster failure in the middle of a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from ebbtide.sources import formats


@contextmanager
def stopped_while_writing(*path_parts: str) -> Iterator[None]:
    """Fail the write whose path contains all `path_parts`, leaving partial output, and assert that the block raises."""
    original_save = formats.save

    def save_or_fail(df, path, file_format, *options):
        if all(part in path for part in path_parts):
            Path(path).mkdir(parents=True)
            (Path(path) / f"part-0.{file_format}").write_text(
                "made up for the test: half of a file"
            )
            raise RuntimeError("stopped on purpose")
        original_save(df, path, file_format, *options)

    with patch.object(formats, "save", save_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
