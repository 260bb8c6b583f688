import re
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eddy.operators import sharing
from eddy.operators.sharing import most_shared
from eddy.plans import shop
from tests import oracle


def every_pair(links, k):
    members = defaultdict(set)
    for member, item in links:
        if member is not None and item is not None:
            members[item].add(member)
    rows = set()
    for a, of_a in members.items():
        scored = [(-Fraction(len(of_a & of_b), len(of_a | of_b)), b, len(of_a & of_b)) for b, of_b in members.items() if b != a and of_a & of_b]
        rows |= {(a, rank, b, both, float(-score)) for rank, (score, b, both) in enumerate(sorted(scored)[:k], 1)}
    return rows


LINKS = st.lists(st.tuples(st.none() | st.integers(0, 7).map(str), st.none() | st.sampled_from("abcdefghij")), max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(links=LINKS, wide=st.integers(0, 6))
def test_any_width_gives_the_partners_of_a_full_comparison(spark, links, wide):
    df = spark.createDataFrame(links, "user string, page string")
    rows = [tuple(r) for r in most_shared(df, "user", "page", 2, wide).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == every_pair(links, 2)


def test_a_crawler_does_not_make_all_pairs(spark):
    pages = [f"p{i:04}" for i in range(3000)]
    links = [("crawler", p) for p in pages] + [("ann", "p0001"), ("ann", "p2000")]
    rows = most_shared(spark.createDataFrame(links, "user string, page string"), "user", "page", 2).where("page IN ('p0001', 'p0002')").collect()
    assert [(r.page, r.other, r.both, r.score) for r in sorted(rows)] == [
        ("p0001", "p2000", 2, 1.0), ("p0001", "p0000", 1, 0.5), ("p0002", "p0000", 1, 1.0), ("p0002", "p0003", 1, 1.0)]


@pytest.mark.parametrize("wide", [2, 500])
def test_product_lists_do_not_depend_on_the_width(spark, odd_dir, wide):
    oracle.assert_same(shop.product_also_viewed(spark, odd_dir, wide), odd_dir, shop.PRODUCT_ALSO_VIEWED_SQL)


def test_pairs_are_divided_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(sharing, "PAIRS_PER_TASK", 50)
    links = [(f"u{i}", f"p{(i * j) % 11:02}") for i in range(12) for j in range(6)]
    rows = [tuple(r) for r in most_shared(spark.createDataFrame(links, "user string, page string"), "user", "page", 3).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == every_pair(links, 3)


def test_only_the_best_partners_of_each_way_are_shuffled(spark):
    links = [("crawler", f"p{i:02}") for i in range(20)] + [(f"u{i}", f"p{j:02}") for i in range(6) for j in range(i, i + 3)]
    result = most_shared(spark.createDataFrame(links, "user string, page string"), "user", "page", 2, 5)
    # By counts of single members, by groups, and of both together.
    assert result._jdf.queryExecution().executedPlan().toString().count(", Partial") == 3
    assert {tuple(r) for r in result.collect()} == every_pair(links, 2)


def test_pairs_are_counted_by_their_numbers_alone(spark):
    links = [("crawler", f"p{i:02}") for i in range(9)] + [("ann", "p01"), ("ann", "p02"), ("ann", "p02"), ("bob", "p02"), ("bob", "new"), (None, "p01"), ("bob", None)]
    result = most_shared(spark.createDataFrame(links, "user string, page string"), "user", "page", 2, 5)
    assert re.search(r"keys=\[id1#\d+L, id2#\d+L\], functions=\[partial_count", result._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in result.collect()} == every_pair(links, 2)
