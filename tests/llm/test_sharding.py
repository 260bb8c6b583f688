import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eddy.llm.sharding import balanced_shards, shard_by_bytes
from eddy.sources.tables import load


def _check(rows, shards, tolerance):
    """Slots without gaps, and shards of near equal size."""
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((r.text or "").encode()) + 16 for r in rows)
    even = sum(sizes.values()) / shards
    assert all(abs(sizes[i] - even) <= 2 * tolerance * even + largest for i in range(shards))


def test_stored_documents(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in load(spark, sf_small, "documents", "doc_id", "text").collect()}
    rows = balanced_shards(spark, sf_small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("cell_bytes", [64 << 20, 500])
def test_copies_ties_and_nulls(spark, cell_bytes):
    rows = [(i, "copy of one text") for i in range(2000)] + [(i, f"text {i} " * (i % 7)) for i in range(3000)]
    rows += [(None, None), (1, None), (1, ""), (1, "é")] + [(5, "same row")] * 500
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as shard", "7 as size", "8 as n").repartition(5)
    got = shard_by_bytes(df, 8, cell_bytes=cell_bytes).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t in rows)
    _check(got, 8, 0.002)
    assert shard_by_bytes(df.limit(0), 8).count() == 0


def test_other_input_splits_between_passes(spark, sf_small):
    """The last pass may run with other splits than the first, as after the loss of executors."""
    docs = load(spark, sf_small, "documents", "doc_id", "text")
    sharded = shard_by_bytes(docs, 4, cell_bytes=20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 << 10))
    try:
        rows = sharded.withColumn("again", F.lit(1)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    _check(rows, 4, 0.002)
