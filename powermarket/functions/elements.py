"""Entity expansion and element path counts, which Spark's XML parser does not support.

Both use the standard library parser, which never fetches external entities and rejects unbounded expansion.
"""

from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from powermarket.functions.archives import ArchiveMember, ArchiveReader
from powermarket.functions.columns import ColumnOrName
from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)


def with_entity_expansion(reader: ArchiveReader) -> ArchiveReader:
    """Wrap ``reader`` to expand declared XML entities, since Spark ignores entity declarations."""

    def expand_entities(body: bytes) -> bytes:
        try:
            return ElementTree.tostring(
                ElementTree.fromstring(body.decode("utf-8-sig"))
            )
        except (UnicodeDecodeError, ElementTree.ParseError, RecursionError):
            return body

    def read_expanded(payload: bytes) -> Iterator[ArchiveMember]:
        for name, body, error in reader(payload):
            yield name, (
                expand_entities(body) if body and b"<!ENTITY" in body else body
            ), error

    return read_expanded


def count_element_paths(body: ColumnOrName) -> Column:
    """Return a map from each element path, such as ``document/timeseries``, to its number of occurrences.

    Names are lowercased and stripped of namespace prefixes. Returns null unless the document is well-formed UTF-8 XML.
    """

    @arrow_udf("map<string, bigint>")
    def count_paths(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_element_paths(body.as_py() or b"") for body in bodies],
            pa.map_(pa.string(), pa.int64()),
        )

    return count_paths(body)


def _count_element_paths(body: bytes) -> list[tuple[str, int]] | None:
    counts, path_stack = Counter(), [""]

    def handle_start_element(name: str, _attributes: dict) -> None:
        path_stack.append(f"{path_stack[-1]}/{name.rpartition(':')[2].lower()}")
        counts[path_stack[-1]] += 1

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _name: path_stack.pop(),
    )
    try:
        parser.Parse(body.decode("utf-8-sig"), True)
    except (UnicodeDecodeError, expat.ExpatError):
        return None
    return [(path[1:], count) for path, count in counts.items()]
