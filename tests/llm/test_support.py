"""Tests for the utilities shared by the corpus operators."""

import re
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, transform

from powermarket.llm.support import components, spans, tables, tiles
from powermarket.llm.support.batches import (
    lengths_to_offsets,
    pack_runs,
    slices_by_weight,
    unpack_runs,
)
from powermarket.llm.support.calibration import calibrate, sigmoid
from powermarket.llm.support.workspace import workspace
from tests.llm.corpus import find_component_roots
from tests.support.tables import create_dataframe


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_star_edges_point_to_smallest_node_in_component(edges):
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    star_edges = components.build_star_edges(
        *np.array(edges, np.int64).reshape(-1, 2).T
    ).to_pydict()
    assert dict(zip(*star_edges.values(), strict=True)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_handles_chain_and_hub_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_BYTES_PER_CONTRACTION", 1)
    chain = Random(1).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        with workspace(spark) as ws:
            actual = dict(
                components.connected_components(
                    create_dataframe(spark, edges, "a long, b long"), ws
                ).collect()
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_skewed_bucket_is_tiled_and_each_pair_is_compared_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE_SIDE", 8)
    members = [(node % 3 and 1, node, node % 2 == 0) for node in range(60)] + [
        (2, 99, False),
        (3, 98, True),
    ]

    def emit_pairs(rows, pairs):
        for probe, member in pairs:
            nodes = rows["node"].to_numpy()
            yield pa.record_batch(
                {
                    "a": nodes[probe],
                    "b": nodes[member],
                    "tile": rows["tile"].to_numpy()[probe],
                }
            )

    with workspace(spark) as ws:
        members_df = create_dataframe(
            spark, members, "bucket long, node long, is_probe boolean"
        )
        compared_pairs = tiles.compare_in_buckets(
            members_df, ["bucket"], emit_pairs, "a long, b long, tile long", ws, 5
        ).collect()
    expected = [
        (a, b)
        for bucket, a, is_probe in members
        for other_bucket, b, _ in members
        if is_probe and bucket == other_bucket
    ]
    assert Counter((row.a, row.b) for row in compared_pairs) == Counter(expected)
    assert len({row.tile for row in compared_pairs}) > 8


def test_global_positions_are_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with workspace(spark) as ws:
            indexed_df = tables.with_global_position(
                spark.range(500).select((col("id") * 7 % 250).alias("v")), ["v"], ws
            )
            assert len(indexed_df.inputFiles()) > 1
            assert sorted(indexed_df.collect()) == [
                (position // 2, position) for position in range(500)
            ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_materializing_dataframe_preserves_session_config(spark):
    with workspace(spark) as ws:
        original_conf = spark.conf.getAll
        assert ws.keep(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.getAll == original_conf


def test_span_offsets_use_code_points(spark):
    texts = [None, "", "none", "1", "😀 12 ﻿é 345", " ".join(map(str, range(700)))]
    text = col("text")
    match_spans = spans.find_matches(text, "[0-9]+")
    following_text = transform(
        match_spans,
        lambda span: spans.between(
            spans.to_fixed_width(text), span["end"] + 1, span["end"] + 3
        ),
    )
    running_max_length = spans.exclusive_scan(
        transform(match_spans, lambda span: F.length(span["value"])), greatest
    )
    for row in (
        create_dataframe(spark, zip(texts), "text string")
        .select(text, match_spans, following_text, running_max_length)
        .collect()
    ):
        matches = list(re.finditer("[0-9]+", row[0] or ""))
        assert row[1] == [(*match.span(), match[0]) for match in matches]
        assert row[2] == [
            row[0][match.end() + 1 : match.end() + 3] for match in matches
        ]
        assert (
            row[3]
            == list(accumulate((len(match[0]) for match in matches), max, initial=0))[
                :-1
            ]
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_runs_round_trip_through_packing_and_slicing(lengths, limit):
    values = np.arange(sum(lengths))
    offsets = lengths_to_offsets(lengths)
    slices = list(slices_by_weight(np.array(lengths), limit))
    assert [
        length for chunk_slice in slices for length in lengths[chunk_slice]
    ] == lengths
    assert all(sum(lengths[chunk_slice][:-1]) <= limit for chunk_slice in slices)
    chunks = [
        unpack_runs(pack_runs(values, offsets)[chunk_slice], np.int64)[0].tolist()
        for chunk_slice in slices
    ]
    assert sum(chunks, []) == values.tolist()


def test_calibration_recovers_true_log_odds_and_stays_finite():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 50_000)
    calibration = calibrate(
        margins, rng.random(len(margins)) < sigmoid(20 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (20, -1), rel=0.05
    )
    for labels in ([0, 0, 1, 1], [1, 1, 1, 1]):
        assert (
            np.abs(
                calibrate(np.arange(4.0), np.array(labels)).log_odds(np.arange(4.0))
            ).max()
            < 5
        )
