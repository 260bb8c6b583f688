"""Find and redact personal data with patterns and boosted candidates.

Four kinds with a checkable format are found by pattern: e-mail addresses, IP
addresses, payment card numbers and international phone numbers. Loose patterns
then propose further, overlapping spans; boosted trees judge them by format and
context. They learn from candidates that the strict patterns confirm, phone
numbers also without their country code, and from those whose form shows that
they are something else, such as dates and versions. A candidate that is neither
teaches nothing: it may be what the strict patterns miss. Examples are counted
over all texts, and a threshold calibrated on other documents selects what is
added. All work on texts is done by SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.boosting import boost, log_odds, predict, threshold
from eddy.sources.tables import load

KINDS = ["email", "ip", "card", "phone"]
_USER = "[A-Za-z0-9._%+-]"
# A match may begin only where a run begins or the last match ended: same matches, linear time.
PATTERNS = {
    "email": rf"(?:(?<!{_USER})|\G){_USER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Candidates: anything around an @, numbers with any single separators, and plain long numbers.
LOOSE = [
    ("@", r"(?:(?<![^\s<>,;\"'])|\G)[^\s@<>,;\"']++@[^\s@<>,;\"']++"),
    ("", r"(?<![0-9+])\+?\(?[0-9]++(?:[ ./()-]{1,2}[0-9]++)++"),
    ("", r"(?<![0-9])[0-9]{7,}+"),
]
_YEAR, _MONTH_OR_DAY = "(?:1[0-9]|20)[0-9]{2}", "(?:0?[1-9]|[12][0-9]|3[01])"
# Whole candidates that are no personal data.
ORDINARY = "^(?:" + "|".join([
    rf"{_YEAR}([-/. ]){_MONTH_OR_DAY}\1{_MONTH_OR_DAY}(?:[ -][0-9]{{1,2}})?",  # date, perhaps with the hour
    rf"{_MONTH_OR_DAY}([-/. ]){_MONTH_OR_DAY}\2{_YEAR}(?:[ -][0-9]{{1,2}})?",
    rf"{_YEAR}(?:[ ./-]{{1,2}}{_YEAR}){{1,3}}",  # range of years
    r"[0-9]++\.[0-9]++",  # decimal number
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){2,3}",  # version
    r"1[0-9]{9}(?:[0-9]{3})?",  # seconds or milliseconds since 1970
    r"[^@]*+@[^.]*+",  # no domain
]) + ")$"
#: A span with the characters before and after it, so that judging it does not read the text again.
SPAN = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
CONTEXT = 24
#: Fewest matches that are located together; see :func:`spans`.
CHUNK = 64


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, needs: str = "") -> Column:
    """Leftmost matches that do not overlap, with start and end in code points.

    An array grows by being copied, so a text with n matches has them located in
    chunks of about the square root of n, which are then moved to their places.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    around = _once(parts, lambda p: F.arrays_zip(
        p["gaps"].alias("gap"), p["matches"].alias("found"), F.concat(F.array(F.lit("")), p["matches"]).alias("last"),
        F.slice(p["gaps"], F.lit(2), F.size(p["gaps"])).alias("next"),
    ))
    pairs = F.transform(around, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), x["found"].alias("found"),
        F.right(F.concat(x["last"], x["gap"]), F.lit(CONTEXT)).alias("before"), F.left(x["next"], F.lit(1)).alias("after"),
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"), x["before"].alias("before"), x["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def chunks(pairs: Column) -> Column:
        size = F.greatest(F.lit(CHUNK), F.ceil(F.sqrt(F.size(pairs))).cast("int"))
        return F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda i: F.aggregate(F.slice(pairs, i, size), start, step))

    def place(done: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["out"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"),
            s["found"].alias("found"), s["before"].alias("before"), s["after"].alias("after")))
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.concat(done["parts"], F.array(moved)).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    found = F.flatten(F.aggregate(_once(pairs, chunks), first, place, lambda done: done["parts"]))
    # What follows the last match comes as a pair without a match.
    found = F.filter(found, lambda s: s["found"].isNotNull())
    possible = text.contains(needs) if needs else text.rlike("[0-9]")
    return F.when(possible, found).otherwise(F.array().cast(SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    size = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(_digits(found))).otherwise(F.lit(False))
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _blocks(spans: Column) -> Column:
    """Spans in order, in about as many blocks as each holds, so that looking for those
    at a place takes two short searches instead of a long one."""

    def cut(ordered: Column) -> Column:
        size = F.greatest(F.lit(8), F.ceil(F.sqrt(F.size(ordered))).cast("int"))
        block = lambda i: _once(F.slice(ordered, i, size), lambda b: F.struct(
            F.get(b, F.lit(0))["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(ordered), F.lit(1)), size), block)

    return _once(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span")))), cut)


def _touches(span: Column, blocks: Column, also=lambda other: F.lit(True)) -> Column:
    """Whether a span of ``blocks`` for which ``also`` holds overlaps ``span``."""
    overlaps = lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"])
    return F.coalesce(F.exists(blocks, lambda b: overlaps(b) & F.exists(b["spans"], lambda o: overlaps(o) & also(o["span"]))), F.lit(False))


def _in_word(span: Column) -> Column:
    """Whether a number is a piece of a longer name, such as a hexadecimal digest."""
    around = F.concat(F.right(span["before"], F.lit(1)), F.coalesce(span["after"], F.lit("")))
    return ~span["found"].contains("@") & around.rlike("[A-Za-z_]")


def _ordinary(span: Column) -> Column:
    """Whether the form of a candidate shows that it is no personal data."""
    digits = _digits(span["found"])
    size = F.length(digits)
    wrong_size = ~span["found"].contains("@") & ((size < 7) | (size > 19))
    return wrong_size | F.when(size.between(13, 19), ~_luhn(digits) & ~span["found"].contains("@")).otherwise(F.lit(False)) | (
        span["found"].rlike(ORDINARY) | _in_word(span)
    )


def _examples(span: Column) -> Column:
    """A confirmed candidate and, if it is an international phone number, the same
    as people write it at home."""
    at_home = F.regexp_replace(span["found"], r"^\+(?:[0-9]{1,3}[ ./-]+)?", "")
    plain = span.withField("found", at_home)
    return F.when(span["found"].startswith("+"), F.array(span, plain)).otherwise(F.array(span))


def _features(span: Column) -> list[Column]:
    """Small whole numbers, so that equal candidates can be counted together."""
    found, before = span["found"], span["before"]
    count = lambda other: F.length(F.regexp_replace(found, other, ""))
    return [
        F.least(F.length(_digits(found)), F.lit(20)),
        F.least(count(r"[^ ./()-]"), F.lit(8)),
        F.least(count(r"[^.]"), F.lit(4)),
        found.contains("@").cast("int"),
        found.rlike(r"^\+").cast("int"),
        found.contains("(").cast("int"),
        found.rlike(r"\.[A-Za-z]{2,}$").cast("int"),
        before.rlike(r"[0-9]\s*$").cast("int"),
        _in_word(span).cast("int"),
        before.rlike(r"(?i)(?:tel|phone|call|fax|mail|contact|card|address)").cast("int"),
    ]


def with_base(docs: DataFrame, text: str) -> DataFrame:
    """Add the column ``_t`` (text; null: empty), an array of spans per kind, and
    ``_loose``, the candidates that touch no span."""
    out = docs.withColumn("_t", F.coalesce(F.col(text), F.lit("")))
    valid = lambda kind: lambda s: _valid(kind, s["found"])
    out = out.withColumns({f"_{k}": F.filter(spans(F.col("_t"), PATTERNS[k], NEEDS[k]), valid(k)) for k in KINDS})
    return out.withColumns({"_loose": F.concat(*[spans(F.col("_t"), p, needs) for needs, p in LOOSE])})


def learn(found: DataFrame, precision: float):
    """Trees and threshold from counts of examples over all texts of ``found``.

    The driver gets one row per distinct combination of features, whose number
    does not depend on the number of texts. One text in four calibrates."""
    base = _blocks(F.concat(*[F.col(f"_{k}") for k in KINDS]))
    label = lambda s, base: F.when(_touches(s, base), 1).when(_ordinary(s), 0)
    # Only the candidates leave a text, not copies of the text with each of them.
    labelled = _once(base, lambda b: F.transform("_loose", lambda s: F.struct(s.alias("s"), label(s, b).alias("y"))))
    labelled = F.filter(labelled, lambda c: c["y"].isNotNull())
    seen = found.where(F.size("_loose") > 0).select(
        (F.pmod(F.xxhash64("_t"), F.lit(4)) == 0).alias("held"), F.explode(labelled).alias("c")
    ).select("held", "c.y", F.explode(F.when(F.col("c.y") == 1, _examples(F.col("c.s"))).otherwise(F.array("c.s"))).alias("s"))
    features = _features(F.col("s"))
    names = [f"f{i}" for i in range(len(features))]
    cells = (
        seen.select("held", "y", *[f.alias(n) for f, n in zip(features, names)])
        .groupBy("held", *names).agg(F.sum("y"), F.count("*")).collect()
    )
    table = np.array([[*map(int, c)] for c in cells], np.int64).reshape(-1, len(names) + 3)
    held, x, positive, total = table[:, 0] == 1, table[:, 1:-2], table[:, -2], table[:, -1]
    trees = boost(x[~held], positive[~held], total[~held])
    odds = sum(predict(t, x[held]) for t in trees)
    return trees, threshold(odds, positive[held], total[held], precision)


def _kind(found: Column) -> Column:
    """Place in KINDS by format."""
    return (
        F.when(found.contains("@"), 0).when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1)
        .when(F.length(_digits(found)) >= 13, 2).otherwise(3)
    )


def find_personal_data(docs: DataFrame, text: str = "text", precision: float = 0.98) -> DataFrame:
    """Add ``base`` and ``personal``: arrays of (kind, start, end), the kind as its
    place in ``KINDS``, sorted by kind and start. ``base`` has what the strict
    patterns find; ``personal`` also what the model adds, which touches no other span.

    Positions are code points, the end exclusive. Null and empty texts have
    none, repeated rows the same; an empty table gives an empty result. Other
    columns are kept, except any named ``base`` or ``personal``.
    """
    docs = docs.drop("base", "personal")
    found = with_base(docs, text)
    trees, least = learn(found, precision)
    plain = lambda k: lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    base = F.concat(*[F.transform(F.col(f"_{name}"), plain(k)) for k, name in enumerate(KINDS)])
    found = found.withColumn("base", base)
    added = _once(_blocks(F.col("base")), lambda base: F.filter("_loose", lambda s: ~_touches(s, base) & ~_ordinary(s)))
    found = found.withColumn("_free", F.when(F.size("_loose") > 0, added).otherwise(F.array().cast(SPAN)))
    judged = F.transform("_free", lambda s: F.struct(
        log_odds(trees, _features(s)).alias("odds"), s["start"].alias("start"), s["end"].alias("end"), _kind(s["found"]).alias("kind")
    ))
    found = found.withColumn("_judged", F.filter(judged, lambda s: s["odds"] >= F.lit(least)))
    # Of candidates that overlap, the likeliest stays, then the longest, then the first.
    rank = lambda s: F.struct(s["odds"], s["end"] - s["start"], -s["start"])
    best = _once(_blocks(F.col("_judged")), lambda all: F.filter("_judged", lambda s: ~_touches(s, all, lambda o: rank(o) > rank(s))))
    more = F.array_distinct(F.transform(best, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.withColumn("personal", F.array_sort(F.concat("base", more))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "base", "personal"
    )


def redact(docs: DataFrame, text: str = "text", precision: float = 0.98) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``[EMAIL]``. Spans that
    overlap are replaced together, under the kind of the first."""
    names = docs.columns
    # Keep all columns under names that cannot clash with the spans.
    safe = [f"c{i}" for i in range(len(names))]
    own = safe[names.index(text)]
    found = find_personal_data(docs.toDF(*safe), own, precision)
    ordered = F.array_sort(F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    whole = F.col(own)

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(whole, done["at"] + 1, s["start"] - done["at"])
        out = F.concat(done["out"], F.array(gap, labels[s["kind"]]))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], out).otherwise(done["out"]).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(whole, done["at"] + 1, F.length(whole)))
    clean = F.when(F.size("personal") > 0, F.aggregate(ordered, start, step, rest)).otherwise(whole)
    return found.withColumn(own, clean).select(*safe).toDF(*names)


def _listed(column: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the strict
    patterns find, and the list of all spans."""
    found = find_personal_data(load(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("personal").alias("spans"),
    )
