"""Find near-duplicate embeddings by joining on shared cap filters and verifying cosine similarity.

Exact and near duplicates would be compared pairwise in every filter they share. To avoid this, vectors
within a small angle of a leader are first clustered into a *ball*, whose members are all linked. A ball
is indexed under the filters of all its members. The angle between two leaders usually proves that either
all or none of the cross-ball pairs are linked; members are compared only when it is inconclusive.
Most balls are singletons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_size,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.cap_filters import CapFilters, build_filters, normalize_rows
from powermarket.llm.support.batches import expand_ranges
from powermarket.llm.support.components import connected_components
from powermarket.llm.support.tiles import PairBatches, compare_in_buckets
from powermarket.llm.support.workspace import Workspace, keep_result, workspace

SIGN_BITS = 128

_MIN_DIMENSION = 4
_VECTORS_PER_BATCH = 1024
_VALUES_PER_BATCH = 1 << 21

# Safety margin for angular bounds, well above floating-point rounding error.
_ANGLE_MARGIN = 1e-6


def near_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``. Recall
    is approximately ``recall`` at the threshold and higher above it. ``n_links`` counts a row's direct
    links, ``component_id`` is the minimum ID in its connected component, and ``kept`` marks rows with that ID.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Shorter
    vectors are zero-padded. IDs do not affect linking: duplicate rows link to each other and each
    produce an output row. Null IDs are ignored when choosing ``component_id``.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    n_vectors, max_length = embeddings.agg(
        count("*"), F.max(array_size("embedding"))
    ).first()
    dimension = max(max_length or 0, _MIN_DIMENSION)
    max_angle = math.acos(threshold)
    filters = build_filters(dimension, n_vectors, threshold, recall, seed)

    with workspace(embeddings.sparkSession) as ws:
        with_signatures = embeddings.select(
            "vec_id", "embedding", _compute_sign_bits(dimension, seed).alias("signs")
        )
        nodes = ws.keep(
            with_signatures.withColumn("node", monotonically_increasing_id())
        )
        members = ws.keep(
            _assign_balls(nodes, dimension, max_angle / 2 - _ANGLE_MARGIN, ws)
        )
        valid_members = members.filter(isnotnull("signs"))
        balls = ws.keep(_summarize_balls(valid_members))

        candidates = _find_candidate_ball_pairs(
            valid_members, filters, dimension, max_angle, ws
        )
        classified_pairs = ws.keep(
            _classify_ball_pairs(candidates, balls, dimension, threshold)
        )
        fully_linked_pairs = classified_pairs.filter("all_linked")
        member_links = ws.keep(
            _compare_members(
                classified_pairs.filter("NOT all_linked"),
                valid_members,
                dimension,
                threshold,
                ws,
            )
        )
        roots = connected_components(
            fully_linked_pairs.select("a", "b").union(member_links.select("a", "b")), ws
        )
        return keep_result(
            _build_duplicate_summary(
                members,
                ws.keep(_aggregate_ball_links(balls, fully_linked_pairs, roots, ws)),
                member_links,
            )
        )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so squares cannot overflow. Invalid rows are zeroed."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    values = pc.list_flatten(vectors).cast(pa.float64()).fill_null(math.nan)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = values.to_numpy()
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return np.clip(
        np.einsum("ij,ij->i", left, right)
        / np.where(norm_products > 0, norm_products, 1),
        -1,
        1,
    )


def _cosine_similarity(left_col: str, right_col: str, dimension: int) -> Column:
    @arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _rowwise_cosine_similarity(
                _to_scaled_matrix(left, dimension), _to_scaled_matrix(right, dimension)
            )
        )

    return cosine_udf(left_col, right_col)


def _compute_sign_bits(dimension: int, seed: int) -> Column:
    """Compute a 128-bit SimHash signature, or null for an invalid vector. Similar vectors differ in few bits."""
    hyperplanes = np.random.default_rng([seed, 1]).standard_normal(
        (dimension, SIGN_BITS)
    )

    @arrow_udf("struct<low: long, high: long>")
    def sign_bits_udf(vectors: pa.Array) -> pa.Array:
        matrix = _to_scaled_matrix(vectors, dimension)
        low, high = np.packbits(matrix @ hyperplanes > 0, axis=1).view(np.int64).T
        return pa.StructArray.from_arrays(
            [low, high], ["low", "high"], mask=pa.array(~matrix.any(axis=1))
        )

    return sign_bits_udf("embedding")


def _assign_balls(
    nodes: DataFrame, dimension: int, radius: float, ws: Workspace
) -> DataFrame:
    """Assign each row a ``ball``, its ``angle`` to the leader, the leader's ``signs`` and its Hamming distance to them.

    Vectors that share a 32-bit signature band form a cell, whose leader is the vector with the minimum ID.
    """
    nodes = nodes.withColumn("cell", shiftright("signs.low", 32))
    cells = nodes.filter(isnotnull("cell")).groupBy("cell")
    min_id_row = F.min(struct("vec_id", "embedding", "signs", "node"))
    leaders = cells.agg(min_id_row.alias("leader"), count("*").alias("n"))
    with_leader = nodes.join(
        ws.keep(leaders.filter("n > 1")).hint("merge"), "cell", "left"
    )
    is_follower = (col("angle") <= radius) & (col("node") != col("leader.node"))
    differing_bits = [
        col("signs")[half].bitwiseXOR(col("leader.signs")[half])
        for half in ("low", "high")
    ]
    return with_leader.withColumn(
        "angle", acos(_cosine_similarity("embedding", "leader.embedding", dimension))
    ).select(
        "vec_id",
        "node",
        "embedding",
        when(is_follower, col("leader.node")).otherwise(col("node")).alias("ball"),
        when(is_follower, col("angle")).otherwise(0.0).alias("angle"),
        when(is_follower, col("leader.signs")).otherwise(col("signs")).alias("signs"),
        when(is_follower, sum(map(bit_count, differing_bits)))
        .otherwise(0)
        .alias("slack"),
    )


def _summarize_balls(members: DataFrame) -> DataFrame:
    ball_stats = members.groupBy("ball").agg(
        count("*").alias("size"),
        F.max("angle").alias("radius"),
        F.min("vec_id").alias("least_id"),
    )
    return (
        members.filter("node = ball")
        .select("ball", "embedding")
        .join(ball_stats.hint("merge"), "ball")
    )


def _find_candidate_ball_pairs(
    members: DataFrame,
    filters: CapFilters,
    dimension: int,
    max_angle: float,
    ws: Workspace,
) -> DataFrame:
    """Return ball pairs ``a < b`` that share a filter, pruned by the Hamming distance between their signatures."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                rows, filter_ids, _ = filters.list_decode(
                    normalize_rows(_to_scaled_matrix(chunk["embedding"], dimension))
                )
                yield chunk.drop_columns("embedding").take(rows).append_column(
                    "filter", pa.array(filter_ids)
                )

    def build_postings(df: DataFrame) -> DataFrame:
        vectors = df.select(col("ball").alias("node"), "signs.*", "slack", "embedding")
        return vectors.mapInArrow(
            emit_postings, "node long, low long, high long, slack int, filter long"
        )

    # Allow four standard deviations above the expected Hamming distance of a pair at the threshold.
    bit_flip_prob = max_angle / math.pi
    max_hamming_distance = (
        SIGN_BITS * bit_flip_prob
        + 4 * math.sqrt(SIGN_BITS * bit_flip_prob * (1 - bit_flip_prob))
        + 1
    )

    def filter_by_hamming_distance(
        table: pa.Table, pair_batches: PairBatches
    ) -> Iterator[pa.RecordBatch]:
        ball_ids = table["node"].to_numpy()
        slack = table["slack"].to_numpy()
        low, high = (table[half].to_numpy().view(np.uint64) for half in ("low", "high"))
        for a, b in pair_batches:
            hamming_distance = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
                high[a] ^ high[b]
            )
            is_candidate = (ball_ids[a] < ball_ids[b]) & (
                hamming_distance <= max_hamming_distance + slack[a] + slack[b]
            )
            yield pa.record_batch(
                {"a": ball_ids[a[is_candidate]], "b": ball_ids[b[is_candidate]]}
            )

    follower_postings = build_postings(members.filter("node != ball")).groupBy(
        "node", "low", "high", "filter"
    )
    postings = build_postings(members.filter("node = ball")).unionByName(
        follower_postings.agg(F.max("slack").alias("slack"))
    )
    postings = ws.keep(postings).withColumn("is_probe", lit(True))
    return compare_in_buckets(
        postings, ["filter"], filter_by_hamming_distance, "a long, b long", ws
    ).distinct()


def _classify_ball_pairs(
    candidates: DataFrame, balls: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Return ball pairs that may be linked, with their sizes. ``all_linked`` marks pairs proven to be fully linked."""
    ball_cols = ("embedding", "size", "radius")
    for side in ("a", "b"):
        prefixed_balls = balls.select("ball", *ball_cols).toDF(
            side, *(f"{side}_{col_name}" for col_name in ball_cols)
        )
        candidates = candidates.join(prefixed_balls.hint("merge"), side)
    angle_headroom = math.acos(threshold) - acos("cosine")
    combined_radius = col("a_radius") + col("b_radius") + _ANGLE_MARGIN
    both_singletons = (col("a_size") == 1) & (col("b_size") == 1)
    return (
        candidates.withColumn(
            "cosine", _cosine_similarity("a_embedding", "b_embedding", dimension)
        )
        .filter(
            when(both_singletons, col("cosine") >= threshold).otherwise(
                angle_headroom >= -combined_radius
            )
        )
        .select(
            "a",
            "b",
            "a_size",
            "b_size",
            (both_singletons | (angle_headroom >= combined_radius)).alias("all_linked"),
        )
    )


def _compare_members(
    pairs: DataFrame,
    members: DataFrame,
    dimension: int,
    threshold: float,
    ws: Workspace,
) -> DataFrame:
    """Return partial counts of cross-ball links for each linked member (``node``) of the ball pairs ``(a, b)``."""

    def count_links(
        table: pa.Table, pair_batches: PairBatches
    ) -> Iterator[pa.RecordBatch]:
        matrix = _to_scaled_matrix(table["embedding"], dimension)
        is_in_b = pc.equal(table["ball"], table["b"]).to_numpy()
        n_links = np.zeros(len(table), np.int64)
        for probe_idx, member_idx in pair_batches:
            a_idx = probe_idx[is_in_b[member_idx]]
            b_idx = member_idx[is_in_b[member_idx]]
            is_linked = (
                _rowwise_cosine_similarity(matrix[a_idx], matrix[b_idx]) >= threshold
            )
            np.add.at(n_links, np.concatenate([a_idx[is_linked], b_idx[is_linked]]), 1)
        yield from table.select(["a", "b", "node"]).append_column(
            "n_links", [n_links]
        ).filter(n_links > 0).to_batches()

    exploded_pairs = pairs.select("a", "b", explode(array("a", "b")).alias("ball"))
    pair_members = members.select("ball", "node", "embedding").join(
        broadcast_if_small(exploded_pairs), "ball"
    )
    pair_members = pair_members.withColumn("is_probe", col("ball") == col("a"))
    schema = "a long, b long, node long, n_links long"
    return compare_in_buckets(
        pair_members,
        ["a", "b"],
        count_links,
        schema,
        ws,
        max(_VALUES_PER_BATCH // dimension, 1),
    )


def _aggregate_ball_links(
    balls: DataFrame, fully_linked_pairs: DataFrame, roots: DataFrame, ws: Workspace
) -> DataFrame:
    """Return each ``ball`` with the link count common to all its members and its component's minimum ID."""
    intra_ball_links = balls.select("ball", (col("size") - 1).alias("n"))
    partial_counts = intra_ball_links.union(
        fully_linked_pairs.select("a", "b_size")
    ).union(fully_linked_pairs.select("b", "a_size"))
    ball_roots = balls.join(
        broadcast_if_small(roots).toDF("ball", "root"), "ball", "left"
    )
    ball_roots = ball_roots.select(
        "ball", "least_id", coalesce("root", "ball").alias("root")
    )
    component_ids = ws.keep(
        ball_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    link_counts = partial_counts.groupBy("ball").agg(F.sum("n").alias("of_ball"))
    return (
        ball_roots.join(link_counts.hint("merge"), "ball")
        .join(component_ids.hint("merge"), "root")
        .drop("root", "least_id")
    )


def _build_duplicate_summary(
    members: DataFrame, ball_totals: DataFrame, member_links: DataFrame
) -> DataFrame:
    node_totals = member_links.groupBy("node").agg(F.sum("n_links").alias("of_node"))
    component_id = coalesce("component_id", "vec_id")
    return (
        members.join(node_totals.hint("merge"), "node", "left")
        .join(ball_totals.hint("merge"), "ball", "left")
        .select(
            "vec_id",
            (coalesce("of_ball", lit(0)) + coalesce("of_node", lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )
