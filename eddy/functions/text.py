"""Text column helpers shared by the ingest, word and sink jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words and is trimmed from lines: space, tab,
# line feed, carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, keeping case and inner text."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def words(c) -> Column:
    """Array of the maximal runs of non-white-space characters, in order.

    Empty tokens (blank lines, leading or trailing space) are dropped.
    """
    parts = F.split(_col(c), f"{WHITESPACE_CLASS}+")
    return F.filter(parts, lambda w: w != F.lit(""))


def utf8(c) -> Column:
    """Decode binary as UTF-8; invalid byte sequences become U+FFFD instead
    of failing the query."""
    return F.make_valid_utf8(_col(c).cast("string"))


def double_text(c) -> Column:
    """Shortest decimal text that reads back as the same double, in the
    ``65.0`` / ``71.25`` / ``NaN`` / ``-999.0`` style."""
    return _col(c).cast("string")


def plain_number_text(c) -> Column:
    """Shortest decimal text without a trailing ``.0`` for whole numbers
    (``1``, ``0``, ``0.5``), the form used to label values as strings."""
    c = _col(c)
    whole = (~F.isnan(c)) & (F.abs(c) < F.lit(1e15)) & (c == F.floor(c))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def contains_text(c, keyword: str) -> Column:
    """Case-sensitive substring test."""
    return F.contains(_col(c), F.lit(keyword))


def _automaton(keywords: tuple[str, ...]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for i, word in enumerate(keywords):
        machine.add_word(word, i)
    machine.make_automaton()
    return machine


def contains_any(c, keywords: list[str]) -> Column:
    """Case-sensitive test for any of ``keywords`` as a substring.

    One keyword stays a built-in expression. Many keywords run as a
    vectorised pandas function over Arrow batches with an Aho–Corasick
    automaton (built once per Python worker), which scans each text once
    however long the keyword list is.
    """
    words_ = tuple(dict.fromkeys(k for k in keywords if k))
    if not words_:
        return F.lit(False)
    if len(words_) == 1:
        return contains_text(c, words_[0])

    cache: dict = {}

    @F.pandas_udf("boolean")
    def any_keyword(texts: pd.Series) -> pd.Series:
        machine = cache.get("m")
        if machine is None:
            machine = cache["m"] = _automaton(words_)
        return texts.map(lambda t: None if t is None else next(machine.iter(t), None) is not None)

    return any_keyword(_col(c))
