"""Word tokenization and shingling. A word is a sequence of characters other than ASCII whitespace."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh64_intdigest

from powermarket.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_SEED = 42


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(utf8: bytes) -> list[bytes]:
    """Split a text into words, lowercasing ASCII letters only."""
    return utf8.lower().split()


def shingle_hashes(utf8: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_size`` words, ASCII-lowercased and joined by single spaces.

    Duplicates are kept. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = split_words(utf8)
    shifted = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
