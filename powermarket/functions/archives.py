"""ZIP extraction, the only parsing step with no built-in Spark function.

Tasks emit members in batches of a few megabytes, so an archive's total uncompressed size is not limited.
"""

import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, substring
from pyspark.sql.types import StructType

from powermarket.functions.columns import ColumnOrName
from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)

ZIP_MAGIC = b"PK"

_MEMBER = "doc_index int, member_name string, body binary, fault string"
_MEMBER_TYPES = {
    "doc_index": pa.int32(),
    "member_name": pa.string(),
    "body": pa.binary(),
    "fault": pa.string(),
}
_BYTES_PER_BATCH = 8 << 20

# Spark values must be smaller than 2 GiB. Leave headroom for the rest of the batch.
_LARGEST_VALUE = (2 << 30) - 2 * _BYTES_PER_BATCH

# ZIP local file header: signature, compression method, compressed size, name length, extra field length.
_LOCAL_HEADER = "<4s4xH8xI4xHH"
_LOCAL_HEADER_SIZE = struct.calcsize(_LOCAL_HEADER)
_LOCAL_SIGNATURE = b"PK\x03\x04"

# (member name, body, error). An error applies to the archive from that member onward.
ArchiveMember = tuple[str | None, bytes | None, str | None]
ArchiveReader = Callable[[bytes], Iterator[ArchiveMember]]


def is_zip(content: ColumnOrName) -> Column:
    """Check whether a payload is a ZIP archive by its magic bytes, regardless of file extension."""
    return substring(content, 1, len(ZIP_MAGIC)) == lit(ZIP_MAGIC)


def members(payload: bytes) -> Iterator[ArchiveMember]:
    """Yield the archive members in order, or the payload itself if it is not an archive.

    Stops at the first unreadable member, which is yielded with an error and no body. An empty archive
    yields one all-null entry, so every input file is represented in the output.
    """
    if not payload.startswith(ZIP_MAGIC):
        yield None, payload, None
        return
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            if not archive.infolist():
                yield None, None, None
            for entry in archive.infolist():
                if entry.file_size > _LARGEST_VALUE:
                    raise zipfile.LargeZipFile(
                        f"one document of {entry.file_size} bytes does not fit in a row"
                    )
                yield entry.orig_filename, archive.read(entry), None
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives raise many different exception types, depending on which bytes are affected.
        yield None, None, f"{type(exc).__name__}: {exc}"


def salvaged_members(payload: bytes) -> Iterator[ArchiveMember]:
    """Like :func:`members`, but after an error, yield any recoverable members tagged with that error."""
    for doc_index, (name, body, error) in enumerate(members(payload)):
        if not error:
            yield name, body, None
            continue
        recovered_members = islice(_scan_local_headers(payload), doc_index, None)
        yield *next(recovered_members, (None, None)), error
        yield from ((*member, error) for member in recovered_members)


def extract_documents(files: DataFrame, reader: ArchiveReader = members) -> DataFrame:
    """Return one row per document, replacing ``content`` with ``doc_index``, ``member_name``, ``body`` and ``fault``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_rows, n_bytes = [], 0
            for row_index, content in enumerate(batch["content"]):
                for doc_index, (name, body, error) in enumerate(
                    reader(content.as_py() or b"")
                ):
                    member_rows.append((row_index, doc_index, name, body, error))
                    n_bytes += len(body or b"")
                    if n_bytes >= _BYTES_PER_BATCH:
                        yield _build_record_batch(batch, member_rows)
                        member_rows, n_bytes = [], 0
            if member_rows:
                yield _build_record_batch(batch, member_rows)

    return files.mapInArrow(
        extract_batches,
        StructType([*files.drop("content").schema, *StructType.fromDDL(_MEMBER)]),
    )


def _build_record_batch(
    files: pa.RecordBatch, member_rows: list[tuple]
) -> pa.RecordBatch:
    row_indices, *columns = zip(*member_rows, strict=True)
    batch = files.drop_columns("content").take(list(row_indices))
    for (name, dtype), values in zip(_MEMBER_TYPES.items(), columns, strict=True):
        batch = batch.append_column(name, pa.array(values, dtype))
    return batch


def _scan_local_headers(payload: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield members by scanning local file headers, since a truncated archive has no central directory."""
    remaining = payload
    while len(remaining) >= _LOCAL_HEADER_SIZE:
        signature, method, compressed_size, name_size, extra_size = struct.unpack_from(
            _LOCAL_HEADER, remaining
        )
        if signature != _LOCAL_SIGNATURE:
            return
        name_end = _LOCAL_HEADER_SIZE + name_size
        name = remaining[_LOCAL_HEADER_SIZE:name_end]
        data = remaining[name_end + extra_size :]
        body = data[:compressed_size]
        remaining = data[compressed_size:]
        if method != zipfile.ZIP_STORED:
            decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
            try:
                body, remaining = (
                    decompressor.decompress(data, _LARGEST_VALUE),
                    decompressor.unused_data or remaining,
                )
            except zlib.error:
                body = b""
        yield name.decode(errors="replace"), body
