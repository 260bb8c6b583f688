import random
import time

from eddy.llm.decontamination import best_end, find_items


def test_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert best_end(pattern, text) == (min(row), row.index(min(row)))


def test_exact_and_edited_passages_are_found(spark):
    item = "Which of the seven rivers of the old valley carries most water in late spring, and why does it?"
    edited = item.replace("seven", "eleven").replace("late", "later")
    docs = [
        (1, "Before it. " + item + " After it."),
        (2, "x\n" + item.upper().replace(" ", "\n") + "\n" + item),
        (3, "Some text " + edited),
        (4, "Which of the rivers is long? " * 40),
        (5, item[: len(item) // 2]),
        (6, None), (7, ""), (8, " "), (9, "y" * 200_000 + item),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'z' as item_id", "0 as distance")
    items = spark.createDataFrame([(70, item), (71, None), (72, ""), (73, " \t"), (None, "words")], "item_id long, text string")
    for size in (1 << 20, 20):
        found = find_items(docs, items, item_bytes=size).collect()
        assert sorted((r.doc_id, r.item_id, r.distance > 0) for r in found) == [
            (1, 70, False), (2, 70, False), (2, 70, False), (3, 70, True), (9, 70, False)
        ]
        first = next(r for r in found if r.doc_id == 1)
        assert (first.start, first.end) == (11, 11 + len(item))
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0


def test_indented_items_in_endless_spaces(spark):
    """Pieces of white space alone would be found at every place of the text."""
    item = "def area(a, b):" + "\n" + " " * 60 + "return a * b" + "\n" + " " * 60 + "# the sides"
    docs = [(1, " " * 500_000 + item + "\n" * 500_000), (2, " " * 1_000_000), (3, item.replace("sides", "sizes"))]
    start = time.monotonic()
    found = find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.distance) for r in found) == [(1, 0), (3, 1)]
    assert time.monotonic() - start < 20
