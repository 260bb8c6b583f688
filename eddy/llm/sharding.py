"""Balanced sharding of a corpus by histogram sort.

Rows are ordered by a 62-bit key whose high half comes from the text and whose
low half spreads equal texts, so copies stay next to each other while a text
that holds a third of all rows can still be cut anywhere. The cuts are found
without moving a text: each round counts the exact bytes and rows below a set
of candidate boundaries and refines only the intervals that still hold a cut,
until every cut is within the tolerance. The texts then cross the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eddy.llm.storage import stored
from eddy.sources.tables import load

KEY_BITS = 62
STEP_BITS = 11
ROW_OVERHEAD = 16


def row_size(text: str = "text"):
    """Bytes a row takes in a shard: its UTF-8 text (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def sort_key(text: str = "text"):
    """Text hash in the high half, a hash of the row's place in the input in
    the low half. The place depends on how Spark splits the input, so the key is
    written with the row and never computed again."""
    half = KEY_BITS // 2
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - half)
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - half)
    return F.shiftleft(high, half).bitwiseOR(low)


def find_splitters(sizes: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Keys that cut ``sizes`` (``_key``, ``_size``) into ``parts`` runs of near
    equal bytes; a row belongs to the run after every splitter <= its key.

    A round sends the driver at most ``parts * 2**STEP_BITS`` counts, whatever
    the number of rows.
    """
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    if not total:
        return [0] * (parts - 1)
    slack = total / parts * tolerance
    targets = [total * i / parts for i in range(1, parts)]
    found: list[int | None] = [None] * len(targets)
    # Intervals that still hold a cut: key prefix -> bytes below the interval.
    open_at = {0: 0}
    bits = KEY_BITS
    while open_at:
        step = min(STEP_BITS, bits)
        rows = sizes
        if bits < KEY_BITS:
            rows = rows.where(F.shiftright("_key", bits).isin(list(open_at)))
        counts = (
            rows.groupBy(F.shiftright("_key", bits - step).alias("bin"))
            .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
            .collect()
        )
        below = dict(open_at)
        narrower: dict[int, int] = {}
        for b, size, n in sorted(map(tuple, counts)):
            start = below[b >> step]
            end = below[b >> step] = start + size
            for i, target in enumerate(targets):
                if found[i] is not None or not start <= target <= end:
                    continue
                near = min(target - start, end - target)
                if near <= slack or n == 1 or bits == step:
                    edge = b if target - start <= end - target else b + 1
                    found[i] = edge << (bits - step)
                else:
                    narrower[b] = start
        open_at, bits = narrower, bits - step
    return found


def _run_of(key, splitters: list[int], first: int = 0):
    """Number of splitters <= key, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < F.lit(splitters[mid]), _run_of(key, splitters[:mid], first)).otherwise(
        _run_of(key, splitters[mid + 1:], first + mid + 1)
    )


def shard_by_bytes(
    docs: DataFrame, shards: int, text: str = "text", tolerance: float = 0.002, cell_bytes: int = 64 << 20
) -> DataFrame:
    """Deal all rows into ``shards`` of near equal size.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to
    the input columns, which are kept as they are unless they bear these names.
    Null and empty texts count the row overhead only, repeated rows are kept
    each, and an empty table gives an empty result. ``tolerance`` is the largest
    error of a cut as a share of a shard; a cut never divides a row. A shard is
    written by as many tasks as it has cells of about ``cell_bytes``.
    """
    docs = docs.drop("shard", "slot")
    keyed = stored(docs.withColumns({"_key": sort_key(text), "_size": row_size(text)}), "shard-keys")
    sizes = keyed.select("_key", "_size")

    splitters = find_splitters(sizes, shards, tolerance)
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    cells = max(1, math.ceil(total / shards / cell_bytes))
    place = {
        "shard": _run_of(F.col("_key"), splitters),
        "_cell": F.pmod(F.xxhash64("_key"), F.lit(cells)).cast("int"),
    }
    # Rows in the earlier cells of the shard: one row per cell.
    filled = sizes.withColumns(place).groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))

    in_cell = Window.partitionBy("shard", "_cell").orderBy("_key")
    return (
        keyed.withColumns(place)
        .withColumn("_rank", F.row_number().over(in_cell) - 1)
        .join(starts, ["shard", "_cell"])
        .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", (F.col("_start") + F.col("_rank")).alias("slot"))
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and checksum of every document, with shards of near
    equal bytes."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return shard_by_bytes(docs, shards).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
