"""MinHash signatures (Broder, 1997) and near-duplicate clustering with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many universal hash functions.
Texts that match on a whole band of the signature are candidates, and are linked if the exact Jaccard
similarity of their shingles meets the threshold. Three steps avoid all-pairs comparison in large clusters:

1. Texts with identical shingle sets are linked directly and reduced to one representative.
2. Each text is verified against the leader of one of its bands, which clusters close duplicates.
3. Only bands that still span several clusters are searched, and only for cross-cluster pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from powermarket.functions.columns import ColumnOrName
from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.batches import pack_rows, unpack_runs, iter_utf8_bytes
from powermarket.llm.support.components import connected_components
from powermarket.llm.support.tiles import PairBatches, compare_in_buckets
from powermarket.llm.support.words import splitmix64_finalize, split_words
from powermarket.llm.support.workspace import Workspace, keep_result, workspace

PARITY_BITS = 1024

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024
_VALUE_BYTES = 4
_SKETCH_SCHEMA = (
    "struct<digest: binary, n_shingles: long, bands: array<long>, parity: binary>"
)


@dataclass(frozen=True)
class MinHash:
    """A MinHash family. Texts of similarity s share no band with probability ``(1 - s**band_size)**n_bands``.

    The defaults miss one pair in 20,000 at a similarity of exactly 0.8, and one in five billion at 0.9.
    """

    shingle_length: int = 5
    n_bands: int = 25
    band_size: int = 5
    seed: int = 0

    def signature(self, text: ColumnOrName) -> Column:
        """Return a text's binary signature, four bytes per hash function. Null and wordless texts all share one."""
        hash_params = self.hash_functions()

        @arrow_udf("binary")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            min_hashes = [
                _compute_min_hashes(
                    _hash_shingles(utf8, self.shingle_length), hash_params
                )
                for utf8 in iter_utf8_bytes(texts)
            ]
            return pack_rows(np.array(min_hashes, ">u4"))

        return compute_signatures(text)

    def hash_functions(self) -> np.ndarray:
        """Return the odd multipliers and the offsets of 32-bit integer permutations, as two column vectors.

        Their high bits, which determine the minimum, form a universal hash family (Dietzfelbinger et al., 1997).
        """
        counters = np.arange(1, 2 * self.n_bands * self.band_size + 1, dtype=np.uint64)
        return (
            splitmix64_finalize(
                splitmix64_finalize(counters) + np.uint64(self.seed)
            ).astype(np.uint32)
            | 1
        ).reshape(2, -1, 1)


DEFAULT_FAMILY = MinHash()


def estimate_jaccard(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hashes in two named signature columns."""
    positions = sequence(lit(1), F.length(left), lit(_VALUE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, _VALUE_BYTES)
        == substring(right, pos, _VALUE_BYTES),
    )
    return when(isnotnull(right), array_size(matches) / array_size(positions))


def jaccard(left: ColumnOrName, right: ColumnOrName, shingle_length: int = 5) -> Column:
    """Return the exact Jaccard similarity of two texts' shingle sets, or 1 if neither text has any words."""

    @arrow_udf("double")
    def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=1024)(
            lambda utf8: _distinct(_hash_shingles(utf8, shingle_length))
        )
        similarities = []
        for a, b in zip(
            map(get_shingles, iter_utf8_bytes(left_texts)),
            map(get_shingles, iter_utf8_bytes(right_texts)),
            strict=True,
        ):
            union_size = len(_distinct(np.concatenate([a, b])))
            similarities.append(
                (len(a) + len(b) - union_size) / union_size if union_size else 1.0
            )
        return pa.array(similarities, pa.float64())

    return compute_similarity(left, right)


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, family: MinHash = DEFAULT_FAMILY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two texts are linked if they share a band and their Jaccard similarity is at least ``threshold``.
    Null and wordless texts form one cluster. Rows with the same id are treated as versions of one
    document and share a cluster. A row with a null id is never linked and gets a null ``class_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")

    with workspace(docs.sparkSession) as ws:

        def verify(candidates: DataFrame) -> DataFrame:
            return _verify_pairs(
                ws.keep(candidates), texts, threshold, family.shingle_length
            )

        sketches = ws.keep(
            texts.select("node", _compute_sketch(family).alias("sketch")).select(
                "node", "sketch.*"
            )
        )
        duplicate_edges, unique_sketches = _split_exact_duplicates(
            sketches.filter(isnotnull("node")), ws
        )
        band_members = _find_shared_bands(unique_sketches, ws)
        components = connected_components(
            duplicate_edges.union(verify(_find_nearest_leaders(band_members))), ws
        )
        cross_pairs = _find_cross_component_pairs(
            band_members, components, unique_sketches, threshold, ws
        )
        components = connected_components(components.union(verify(cross_pairs)), ws)

        clusters = sketches.select("node").join(
            broadcast_if_small(components), "node", "left"
        )
        return keep_result(
            clusters.select(
                col("node").alias("doc_id"), coalesce("root", "node").alias("class_id")
            )
        )


def _hash_shingles(utf8: bytes, length: int) -> np.ndarray:
    """Hash each ``length``-word shingle to 64 bits; a shorter text is one shingle. Each word is hashed only once."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, split_words(utf8)), np.uint64)
    shingle_hashes = word_hashes
    for offset in range(1, min(length, len(word_hashes))):
        shingle_hashes = shingle_hashes[:-1] * _RADIX + word_hashes[offset:]
    return splitmix64_finalize(shingle_hashes)


def _compute_min_hashes(shingles: np.ndarray, hash_params: np.ndarray) -> np.ndarray:
    multipliers, offsets = hash_params
    keys = shingles.astype(np.uint32)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_BATCH):
        hashes = multipliers * keys[start : start + _SHINGLES_PER_BATCH]
        hashes += offsets
        np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
    return min_hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_sketch(family: MinHash) -> Column:
    """Compute each text's sketch. A ``parity`` bit is set if an odd number of the text's shingles hash to it."""
    hash_params = family.hash_functions()
    salts = np.arange(hash_params.shape[1], dtype=np.uint64) << np.uint64(32)

    @arrow_udf(_SKETCH_SCHEMA)
    def build_sketches(texts: pa.Array) -> pa.Array:
        rows = []
        for utf8 in iter_utf8_bytes(texts):
            shingles = _distinct(_hash_shingles(utf8, family.shingle_length))
            parity = np.packbits(
                np.bincount(
                    shingles.view(np.int64) % PARITY_BITS, minlength=PARITY_BITS
                )
                & 1
            )
            bands = (
                splitmix64_finalize(_compute_min_hashes(shingles, hash_params) + salts)
                .reshape(family.n_bands, -1)
                .sum(axis=1)
            )
            rows.append(
                (
                    xxh3_128_digest(shingles.tobytes()),
                    len(shingles),
                    bands.view(np.int64),
                    parity.tobytes(),
                )
            )
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        return pa.StructArray.from_arrays(
            columns, ["digest", "n_shingles", "bands", "parity"]
        )

    return build_sketches("text")


def _split_exact_duplicates(
    sketches: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the smallest node with the same shingles, and the deduplicated sketches."""
    groups = sketches.groupBy("digest").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    representatives = broadcast_if_small(
        ws.keep(groups.filter("root < last").drop("last"))
    )
    joined = sketches.join(representatives, "digest", "left")
    return joined.filter("node > root").select("node", "root"), joined.filter(
        "root IS NULL OR node = root"
    ).drop("root")


def _find_shared_bands(sketches: DataFrame, ws: Workspace) -> DataFrame:
    """Return a row per ``node`` and ``band`` shared with another node, with the band's smallest node as ``leader``."""
    bands = sketches.select("node", explode("bands").alias("band"))
    node_ranges = bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = ws.keep(node_ranges.filter("leader < last").drop("last"))
    return ws.keep(bands.join(leaders.hint("merge"), "band"))


def _find_nearest_leaders(band_members: DataFrame) -> DataFrame:
    band_counts = (
        band_members.filter("node != leader").groupBy("node", "leader").count()
    )
    return band_counts.groupBy("node").agg(
        min_by("leader", struct(-col("count"), "leader")).alias("other")
    )


def _find_cross_component_pairs(
    band_members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    threshold: float,
    ws: Workspace,
) -> DataFrame:
    """Return all cross-component pairs that share a band, pruning those provably below the threshold."""
    labelled = band_members.join(
        broadcast_if_small(components), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    by_band = labelled.groupBy("band", "root").count().groupBy("band")
    band_stats = by_band.agg(
        max_by("root", struct("count", "root")).alias("largest"),
        count("*").alias("n_classes"),
    )
    candidates = (
        labelled.join(ws.keep(band_stats.filter("n_classes > 1")).hint("merge"), "band")
        .join(sketches.select("node", "n_shingles", "parity").hint("merge"), "node")
        .select(
            "band",
            "node",
            "root",
            "n_shingles",
            "parity",
            (col("root") != col("largest")).alias("is_probe"),
        )
    )

    def prune_pairs(rows: pa.Table, pairs: PairBatches) -> Iterator[pa.RecordBatch]:
        nodes, component_ids, sizes = (
            rows[name].to_numpy() for name in ("node", "root", "n_shingles")
        )
        parities = unpack_runs(rows["parity"], np.uint64)[0].reshape(len(rows), -1)
        for probe, member in pairs:
            is_cross_component = component_ids[probe] != component_ids[member]
            a = probe[is_cross_component]
            b = member[is_cross_component]
            # The Hamming distance is a lower bound on the size of the shingle sets' symmetric difference.
            hamming_distance = np.bitwise_count(parities[a] ^ parities[b]).sum(
                axis=1, dtype=np.int64
            )
            min_diff = np.maximum(hamming_distance, np.abs(sizes[a] - sizes[b]))
            total_size = sizes[a] + sizes[b]
            may_match = (
                total_size - min_diff >= threshold * (total_size + min_diff) - 1e-6
            )
            a, b = nodes[a[may_match]], nodes[b[may_match]]
            yield pa.record_batch({"node": np.maximum(a, b), "other": np.minimum(a, b)})

    return compare_in_buckets(
        ws.keep(candidates), ["band"], prune_pairs, "node long, other long", ws
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_length: int
) -> DataFrame:
    """Filter materialized ``(node, other)`` pairs to those whose exact Jaccard similarity meets the threshold."""

    def get_texts(id_col: str) -> DataFrame:
        return (
            texts.toDF(id_col, f"{id_col}_text")
            .join(broadcast_if_small(pairs.select(id_col)), id_col, "semi")
            .hint("merge")
        )

    text_pairs = pairs.join(get_texts("other"), "other").join(get_texts("node"), "node")
    return text_pairs.filter(
        jaccard("node_text", "other_text", shingle_length) >= threshold
    ).select("node", "other")
