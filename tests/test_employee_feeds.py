"""Differently written feeds bound to one record, over small made-up files."""

import os

import pytest

from eddy.session import fresh_dir, local_path
from eddy.sources.employee_feeds import CsvDialect, load_employees

SCHEMA = "empno bigint, ename string, hiredate string, sal double"


def _folder(spark, **files):
    folder = local_path(fresh_dir(spark, "feed"))
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(text)
    return folder


def _rows(df):
    return sorted((r.file_path.rsplit("/", 1)[1], *tuple(r)[1:]) for r in df.collect())


def test_columns_follow_each_files_header(spark):
    one = "sal|ename|empno|hiredate|extra\n1.5|'ANN|LEE'|1|2019-3-7|x\n-|BOB|2|-|\n1|short|3\n"
    two = "empno|ename\n4|EVE\nfour|EVE\n"
    folder = _folder(spark, one=one, two=two)
    dialect = CsvDialect(separator="|", quote="'", nulls=("", "-"))
    good = [
        ("one", 2, 1, "ANN|LEE", "2019-3-7", 1.5, None), ("one", 3, 2, "BOB", None, None, None), ("two", 2, 4, "EVE", None, None, None),
    ]
    broken = [("one", 4, None, None, None, None, "1|short|3"), ("two", 3, None, None, None, None, "four|EVE")]
    load = lambda mode: load_employees(spark, csv=folder, schema=SCHEMA, dialect=dialect, mode=mode)
    assert _rows(load("PERMISSIVE")) == sorted(good + broken)
    assert _rows(load("DROPMALFORMED")) == good
    with pytest.raises(Exception, match="broken line"):
        load("FAILFAST").collect()


def test_json_values_must_fit_their_columns(spark):
    good = ['{"empno": 1, "ename": "A", "sal": 2, "other": [1]}', '{"sal": null, "Empno": 5}', " {} "]
    bad = ['{"empno": 1.5}', '{"empno": "1"}', '{"ename": 3}', '{"sal": "2"}', '{"empno": 1', '{"empno": 1}]', '{"empno": 1}}', '{"empno": 1} {}',
           '{"empno": 1}, {}', "[1]", "7", "", "{empno: 1}", '{"sal": true}']
    df = load_employees(spark, json=_folder(spark, a="\n".join(good + bad)), schema=SCHEMA)
    rows = _rows(df)
    assert [r[2:] for r in rows[:3]] == [(1, "A", None, 2.0, None), (None,) * 5, (None,) * 5]
    assert [r[2:] for r in rows[3:]] == [(None, None, None, None, line) for line in bad]
    loose = "// note\n{empno: 1, 'ename': 'B' /* c */}\n  // note\n{empno: 1} x\n"
    rows = _rows(load_employees(spark, loose_json=_folder(spark, a=loose), schema=SCHEMA))
    assert rows == [("a", 2, 1, "B", None, None, None), ("a", 4, None, None, None, None, "{empno: 1} x")]
