"""Which items share the most members: 'also viewed', 'also bought', 'also installed'."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.sources.tables import materialize

# Pairs of items that one task counts.
PAIRS_PER_TASK = 2_000_000


def most_shared(links: DataFrame, member: str, item: str, k: int = 5, wide: int = 500) -> DataFrame:
    """For every item, the ``k`` other items with the highest Jaccard score of their members.

    ``links`` holds one row per member and item, repeats allowed; rows with a null are
    left out. Returns the item, ``rank`` (from 1), ``other``, ``both`` (members of both)
    and ``score`` (``both`` over members of either). Equal scores go to the other item
    that sorts first; items that share no member are not listed.

    Members with at most ``wide`` items count their pairs of items one by one. A crawler
    that saw the whole catalogue would make all pairs, so members with more items are
    counted between groups: items with the same wide members form a group and share as
    many of them with any other group. Where an item shares only wide members with a
    group, its best partners there are those with the fewest members, so the first
    ``k + 1`` of each group are enough. The result does not depend on ``wide``.
    """
    links = materialize(links.select(F.col(member).alias("m"), F.col(item).alias("a")).dropna().distinct())
    breadth = links.groupBy("m").agg((F.count(F.lit(1)) > wide).alias("wide"))
    links = materialize(links.join(breadth, "m"))
    seen = F.when(F.col("wide"), F.col("m"))
    # Two 64-bit hashes and a count stand for the set of an item's wide members.
    same = F.concat_ws(" ", F.count(seen), F.bit_xor(F.when(F.col("wide"), F.xxhash64("m"))),
                       F.bit_xor(F.when(F.col("wide"), F.xxhash64("m", F.lit(1)))))
    # Numbers in the order of the items stand for them in the pairs, which are by far the most rows.
    items = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.when(F.count(seen) > 0, same).alias("same"))
    items = materialize(items.orderBy("a").withColumn("id", F.monotonically_increasing_id()))
    heads = items.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("g"))
    items = materialize(items.join(heads, "same", "left").drop("same"))
    links = materialize(links.join(items, "a").drop("a"))

    def named(df: DataFrame, suffix: str, *keep: str) -> DataFrame:
        return df.select(*keep, *[F.col(c).alias(c + suffix) for c in df.columns if c not in keep])

    def best(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("score", F.col("both") / (F.col("n1") + F.col("n2") - F.col("both")))
        rank = F.row_number().over(Window.partitionBy("id1").orderBy(F.desc("score"), "id2"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= k)

    # Pairs are many times the links that they come from, so their number decides on the tasks.
    narrow = links.where(~F.col("wide")).select("m", "id")
    count = narrow.groupBy("m").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 1
    narrow = narrow.repartition(math.ceil(count / PAIRS_PER_TASK), "m")
    near = named(narrow, "1", "m").join(named(narrow, "2", "m"), "m").where("id1 < id2")
    near = near.groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("few"))
    # What belongs to the items joins the counted pairs, as far fewer of these are left.
    numbers = items.drop("a")
    near = near.join(named(numbers, "1"), "id1").join(named(numbers, "2"), "id2")

    grouped = links.where("wide").select("m", "g").distinct()
    groups = materialize(named(grouped, "1", "m").join(named(grouped, "2", "m"), "m").groupBy("g1", "g2").agg(F.count(F.lit(1)).alias("many")))
    near = near.join(groups, ["g1", "g2"], "left").withColumn("both", F.col("few") + F.coalesce("many", F.lit(0)))
    way = lambda a, b: F.struct(F.col(f"id{a}").alias("id1"), F.col(f"n{a}").alias("n1"), F.col(f"id{b}").alias("id2"), F.col(f"n{b}").alias("n2"), "both")
    near = near.select(F.inline(F.array(way(1, 2), way(2, 1))))

    place = F.row_number().over(Window.partitionBy("g").orderBy("n", "id"))
    first = numbers.where("g IS NOT NULL").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    far = named(numbers, "1").join(groups, "g1").join(named(first, "2"), "g2").where("id1 <> id2")
    far = far.select("id1", "n1", "id2", "n2", F.col("many").alias("both"))

    # The k best of each way are enough. A pair found both ways has its full count from the
    # first. If that isn't among the item's best there, its lower count from the second
    # can't be among the best of both; and what is ahead of a pair in the second way, where
    # counts may only be too low, is ahead of it in the end as well.
    pairs = best(near).unionByName(best(far)).groupBy("id1", "n1", "id2", "n2").agg(F.max("both").alias("both"))
    name = lambda i, title: items.select(F.col("id").alias(f"id{i}"), F.col("a").alias(title))
    return best(pairs).join(name(1, item), "id1").join(name(2, "other"), "id2").select(item, "rank", "other", "both", "score")
