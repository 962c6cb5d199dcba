"""Helpers for injecting job failures and detecting which files a job modifies."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from powermarket.sources.table import Table


@contextmanager
def stopped_at(method: str, table: Table) -> Iterator[None]:
    """Inject a failure when ``method`` is called on ``table``, and assert that the block raises it.

    For ``replace``, simulate the worst case: the old partitions are deleted but the new ones are not written.
    """
    original_method = getattr(Table, method)

    def inject_failure(self: Table, *args):
        if self.path != table.path:
            return original_method(self, *args)
        if method == "replace":
            original_method(self, args[0], args[1].limit(0))
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, method, inject_failure)
        yield


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``directory``."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def corrupt_file(file: Path) -> None:
    """Corrupt a data file so that any job that reads it fails."""
    file.write_bytes(b"spoilt for the test")
