from eddy.operators.hierarchy import roll_up


def test_trees_circles_and_long_chains(spark):
    """Made-up staff: two trees, a circle of three with a tail, one's own manager, and a chain of 70."""
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 99, 6: 5, 10: 12, 11: 10, 12: 11, 13: 12, 14: 13, 20: 20, 21: 20}
    parents |= {100 + i: 99 + i if i else None for i in range(70)}
    rows = [(i, p, float(i)) for i, p in parents.items()]

    def chain(i):
        seen = []
        while (i := parents.get(i)) in parents and i not in seen:
            seen.append(i)
        return seen, i in parents

    want = {}
    for i in parents:
        team = [j for j in parents if j != i and i in chain(j)[0]]
        above, endless = chain(i)
        want[i] = (None if endless else len(above), len(team), float(sum(team)))
    df = spark.createDataFrame(rows, "who long, boss long, pay double").repartition(4)
    assert {r.who: tuple(r)[1:] for r in roll_up(df, "who", "boss", "pay").collect()} == want
    assert roll_up(df.limit(0), "who", "boss", "pay").count() == 0
