"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_dataframe

DOCUMENTS = "doc_id long, text string, source string"

# Column names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = (
    "_spare_0",
    "_SPARE_1",
    "key",
    "row",
    "node",
    "root",
    "count",
    "position",
    "cuts",
    "a.b",
    "odd `name`",
)

_SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "es",
    "ou",
    "é",
    "ñ",
)


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) tuples, or from plain texts with IDs assigned from 0."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return create_dataframe(spark, records, DOCUMENTS)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def get_shingles(text: str | None, length: int) -> list[str]:
    words = split_words(text)
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return [" ".join(words[start : start + length]) for start in starts]


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
