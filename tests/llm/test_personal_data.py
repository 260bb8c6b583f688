import random
import re
import time

from eddy.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == 2 and not (13 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return out


def _texts():
    # Made-up contact data.
    parts = [
        "ann@mail.example.org", "a@b", "x.y%z@host-1.example.com%q@w.example", "@a.b", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8",
        "0010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111 1111 1111 1112", "4111  1111", "+1 (555) 010-9999",
        "+44 20 7946 0958.", "+1 2", "555 010 9999", "é\U0001F600", " ", "\n", "-", "7", "words", "+", "(", "00000000000000",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choice([" ", "", " and "]) + rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    return [None, "", "1" * 40_000, "a" * 100_000 + "@x.example", "1 2" * 20_000, *texts]


def test_base_spans_equal_plain_patterns(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "0 as base", "0 as start")
    for r in find_personal_data(docs).collect():
        base = [tuple(s) for s in r.base]
        assert base == _expected(r.text)
        assert set(base) <= {tuple(s) for s in r.personal}
        assert [tuple(s) for s in r.personal] == sorted(map(tuple, r.personal))


def test_redaction_keeps_the_rest(spark):
    rows = [
        (1, "Write to ann@mail.example.org or call +1 (555) 010-9999 now.", "x"), (2, None, None), (3, "", "y"),
        (4, "Nothing here in 2020.", "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    got = {r.doc_id: r.text for r in redact(docs.unionByName(docs)).collect()}
    assert got == {1: "Write to [EMAIL] or call [PHONE] now.", 2: None, 3: "", 4: "Nothing here in 2020."}
    assert redact(docs).columns == docs.columns
    assert redact(docs.limit(0)).count() == 0


def test_phone_numbers_without_country_code_are_added(spark):
    # Made-up contact data among ordinary numbers.
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("23456789") for _ in range(n))
    texts = []
    for i in range(300):
        texts.append(f"Item {i}: ring +1 ({number(3)}) {number(3)}-{number(4)} or +44 {number(2)} {number(4)} {number(4)} today.")
        texts.append(f"Item {i}: version {i % 9}.{i % 7}.12 of 2019-0{i % 9 + 1}-1{i % 10}, pages {i}-{i + 12}, years 1990-2004, id 4111 1111 1111 1112.")
    texts += [f"Item {i}: ring 555 010 {number(4)} today." for i in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert all(got[i] == f"Item {i - 600}: ring [PHONE] today." for i in range(600, 700))
    assert all(got[i] == texts[i] for i in range(1, 600, 2))


def test_kinds_are_in_order():
    assert KINDS == ["email", "ip", "card", "phone"]


def test_long_lists_of_numbers_take_time_in_proportion(spark):
    # Made-up contact data; the longer text has ten times the numbers of the shorter one.
    rng = random.Random(7)
    line = lambda: f"ring +1 555 {rng.randint(100, 999)} {rng.randint(1000, 9999)} or {rng.randint(10**7, 10**8)};"
    took = []
    for n in (2_000, 20_000):
        docs = spark.createDataFrame([(1, " ".join(line() for _ in range(n)))], "doc_id long, text string")
        find_personal_data(docs).collect()  # code generation is not part of the time
        start = time.monotonic()
        row = find_personal_data(docs).collect()[0]
        took.append(time.monotonic() - start)
        assert [tuple(s) for s in row.base] == _expected(row.text) and len(row.base) == n
    assert took[1] < 20 * took[0]
