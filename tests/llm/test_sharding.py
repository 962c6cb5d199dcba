"""Tests for stratified sharding."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from powermarket.llm import queries, sharding
from tests.llm import corpus
from tests.support.tables import read_rows


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    expected = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_and_slot_ranges_preserve_source_distribution(spark, tmp_path):
    sources = (
        ["hot"] * 1400
        + ["books"] * 350
        + [None] * 210
        + ["rare"] * 14
        + [f"site {n}" for n in range(3)]
    )
    docs = corpus.documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )
    sharded_df = sharding.assign_shards(docs, 7)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        for slots in (range(300), range(60), range(100, 200)):
            source_counts = Counter(
                row.source for row in rows if row.shard == shard and row.slot in slots
            )
            assert all(
                abs(source_counts[source] - n * source_counts.total() / len(rows)) < 3
                for source, n in Counter(sources).items()
            )

    assert sorted(sharding.assign_shards(docs.repartition(5), 7).collect()) == sorted(
        rows
    )
    assert sorted(sharding.assign_shards(docs, 7, seed=1).collect()) != sorted(rows)

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [(row["slot"], row["doc_id"]) for row in written_rows] == sorted(
        (r.slot, r.doc_id) for r in rows if r.shard == 3
    )


def test_query_returns_metadata_for_every_sample_document(spark, sample_dir):
    rows = queries.stratified_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, queries.N_SHARDS)
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, len(utf8) + 1, zlib.crc32(utf8), "rows")
        for doc_id, utf8 in texts.items()
    )
    assert sorted(row[:4] for row in rows) == expected


def test_skewed_duplicate_rows_are_distributed_across_shards_and_partitions(spark):
    docs = spark.range(40_000).selectExpr(
        "least(id, 20000) AS doc_id", "'text' AS text", "'web' AS source"
    )
    rows = (
        sharding.assign_shards(docs, 10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_shards_balanced_and_contiguous(rows, 10)
    duplicates = [row for row in rows if row.doc_id == 20_000]
    assert max(Counter(row.shard for row in duplicates).values()) < 2200
    assert max(Counter(row.task for row in duplicates).values()) < 0.6 * len(duplicates)


def test_edge_case_rows_are_assigned_unique_slots(spark):
    input_rows = (
        [(1, "a", "x")] * 5
        + [(None, None, None)] * 2
        + [(1, "b", "x"), (1, "a", None), (2, "é" * 10**6, "")]
    )
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, input_rows), "shard", "place", "turn"
    )
    for n_shards in (3, 16):
        rows = sharding.assign_shards(docs, n_shards).collect()
        assert_shards_balanced_and_contiguous(rows, n_shards)
        assert Counter(row[:3] for row in rows) == Counter(input_rows)
        corpus.assert_conflicting_columns_preserved(rows)
    assert sharding.assign_shards(docs.limit(0), 4).collect() == []
