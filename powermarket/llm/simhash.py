"""SimHash near-duplicate detection using the anchor-points algorithm (Afrati et al., 2012).

Two 64-bit fingerprints within Hamming distance d are within d // 2 on at least one half. For 31 bits
of each half, the anchors are the 2**26 codewords of the Hamming code, whose covering radius is 1. A
fingerprint is a probe in its nearest anchor's bucket and is replicated to every anchor within that
radius plus d // 2, which includes the nearest anchor of each neighbour. Each bucket compares its probes
with all its rows, so no matching pair is missed. At distance 3 a fingerprint is replicated to at most
32 anchors; a code over all 64 bits would require thousands.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    every,
    explode,
    from_json,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from powermarket.functions.columns import ColumnOrName
from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.batches import iter_utf8_bytes
from powermarket.llm.support.components import (
    EDGES,
    connected_components,
    build_star_edges,
)
from powermarket.llm.support.tables import get_unused_column_name
from powermarket.llm.support.tiles import PairBatches, compare_in_buckets
from powermarket.llm.support.words import shingle_hashes
from powermarket.llm.support.workspace import Workspace, keep_result, workspace

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: ColumnOrName, shingle_length: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half its shingle hashes, or 0 if it has no words."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _majority_vote(shingle_hashes(utf8, shingle_length))
            for utf8 in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return simhash_udf(text)


def near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows are connected, directly or transitively, if their fingerprints differ in at most
    ``max_distance`` bits. Null texts and texts without words have fingerprint 0 and are matched as usual.
    Ids do not affect matching: duplicate rows are preserved, and null ids are ignored when choosing
    ``component_id``.
    """
    with workspace(docs.sparkSession) as ws:
        clustered = _with_survivors(docs, shingle_length, max_distance, ws)
        return keep_result(
            clustered.select(
                "doc_id", "fingerprint", col("survivor.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each :func:`near_duplicates` component.

    Null ids sort last, and ties are broken by fingerprint. If both are equal, an arbitrary row is kept.
    """
    with workspace(docs.sparkSession) as ws:
        clustered = _with_survivors(docs, shingle_length, max_distance, ws)
        flagged = ws.keep(
            clustered.select(
                "doc_id",
                "fingerprint",
                (col("survivor") == _dedup_sort_key()).alias("survives"),
            )
        )
        by_id = flagged.groupBy("doc_id").agg(
            count("*").alias("n_rows"), every("survives").alias("survives")
        )
        affected_ids = keep_result(by_id.filter("n_rows > 1 OR NOT survives"))
        duplicate_ids = affected_ids.filter("n_rows > 1").select("doc_id")
        survivor_keys = keep_result(
            _filter_by_join(flagged.filter("survives"), duplicate_ids, "semi").drop(
                "survives"
            )
        )

    # Nearly all rows can be filtered by id alone. Recompute fingerprints only for rows with duplicate ids.
    fingerprint_col = get_unused_column_name(docs)
    duplicate_id_docs = _filter_by_join(docs, duplicate_ids, "semi").withColumn(
        fingerprint_col, fingerprint("text", shingle_length)
    )
    deduplicated = _filter_by_join(
        duplicate_id_docs.dropDuplicates(["doc_id", fingerprint_col]),
        survivor_keys,
        "semi",
        fingerprint_col,
    ).drop(fingerprint_col)
    return _filter_by_join(docs, affected_ids.select("doc_id"), "anti").union(
        deduplicated
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, ws: Workspace
) -> DataFrame:
    """Compute the connected components of the distinct fingerprints in column ``node``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def find_edges(table: pa.Table, pairs: PairBatches) -> Iterator[pa.RecordBatch]:
        nodes = table["node"].to_numpy()
        for probe_idx, candidate_idx in pairs:
            is_match = (
                np.bitwise_count(
                    (nodes[probe_idx] ^ nodes[candidate_idx]).view(np.uint64)
                )
                <= max_distance
            )
            yield build_star_edges(
                nodes[probe_idx[is_match]], nodes[candidate_idx[is_match]]
            )

    bucketed = assign_anchors(fingerprints, COVERING_RADIUS + max_distance // 2)
    return connected_components(
        compare_in_buckets(bucketed, ["anchor"], find_edges, EDGES, ws, 1 << 20), ws
    )


def assign_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Replicate each ``node`` to every ``anchor`` within ``radius`` of either half. ``is_probe`` marks the nearest."""
    halves = array(
        *(
            shiftrightunsigned("node", shift).bitwiseAND(2**CODE_BITS - 1)
            for shift in (0, 32)
        )
    )
    word, flip_mask = col("word"), col("flips")
    return (
        fingerprints.select("node", posexplode(halves).alias("half", "word"))
        .withColumn("flips", explode(_flips_by_syndrome(radius)[_syndrome(word)]))
        .select(
            (2 * word.bitwiseXOR(flip_mask) + col("half")).alias("anchor"),
            "node",
            (bit_count(flip_mask) <= COVERING_RADIUS).alias("is_probe"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of set bits. It is 0 exactly for anchors."""
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    return reduce(
        add,
        (
            bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(masks)
        ),
    )


def _flips_by_syndrome(radius: int) -> Column:
    """Return, for each syndrome, all XOR masks with at most ``radius`` set bits that map a word to an anchor."""
    flip_masks = defaultdict(list)
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return from_json(
        lit(str([flip_masks[syndrome] for syndrome in range(2**CHECK_BITS)])),
        "array<array<long>>",
    )


def _majority_vote(hashes: np.ndarray) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")


def _with_survivors(
    docs: DataFrame, shingle_length: int, max_distance: int, ws: Workspace
) -> DataFrame:
    """Return each row's id and fingerprint, with the minimum sort key in its component as ``survivor``."""
    fingerprints = ws.keep(
        docs.select("doc_id", fingerprint("text", shingle_length).alias("fingerprint"))
    )
    nodes = ws.keep(fingerprints.select(col("fingerprint").alias("node")).distinct())
    roots = broadcast_if_small(cluster_fingerprints(nodes, max_distance, ws)).toDF(
        "fingerprint", "root"
    )
    clustered = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    survivors = clustered.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("survivor")
    )
    return clustered.join(ws.keep(survivors).hint("merge"), "root")


def _filter_by_join(
    df: DataFrame, keys_df: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Apply a null-safe semi or anti join, matching ``doc_id`` and ``extra_keys`` to the columns of ``keys_df``."""
    key_col = get_unused_column_name(df)
    join_keys = zip(["doc_id", *extra_keys], keys_df.columns, strict=True)
    lookup = broadcast_if_small(keys_df).select(struct("*").alias(key_col))
    return df.join(
        lookup,
        [col(key).eqNullSafe(col(key_col)[field]) for key, field in join_keys],
        how,
    )
