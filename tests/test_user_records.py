"""User-record parsing against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from questflow.sources.user_records import USER_FIELDS, parse_records, rejected_lines, valid_records

INT_RE = re.compile(r"[+-]?[0-9]+")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def _int(text, bits):
    if not INT_RE.fullmatch(text):
        raise ValueError(text)
    v = int(text)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        raise ValueError(text)
    return v


def _ts(text):
    if not TS_RE.fullmatch(text):
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def _bool(text):
    if text not in ("true", "false"):
        raise ValueError(text)
    return text == "true"


PARSERS = {
    "bigint": lambda t: _int(t, 64),
    "int": lambda t: _int(t, 32),
    "double": float,
    "date": _date,
    "timestamp_ntz": _ts,
    "boolean": _bool,
    "string": lambda t: t,
}


def plain_parse(line: str):
    """Typed fields of a valid line, or None for a line that must become a default row."""
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split("\t")
    if len(fields) != 35:
        return None
    out = []
    for (name, dtype), text in zip(USER_FIELDS, fields):
        if text == "":
            if name in ("user_id", "updated_at"):
                return None
            out.append(None)
            continue
        try:
            out.append(PARSERS[dtype](text))
        except ValueError:
            return None
    return out


def _check_table(spark, path):
    lines = spark.read.parquet(path)
    got = {r["line_id"]: r for r in parse_records(lines).collect()}
    table = pq.read_table(path).to_pylist()
    assert len(got) == len(table)
    n_bad = 0
    for row in table:
        want = plain_parse(row["line"])
        have = got[row["line_id"]]
        if want is None:
            n_bad += 1
            assert have["parse_error"] is not None, row["line"]
            assert all(have[name] is None for name, _ in USER_FIELDS)
        else:
            assert have["parse_error"] is None, (row["line"], have["parse_error"])
            for (name, _), value in zip(USER_FIELDS, want):
                assert have[name] == value, (name, have[name], value)
    return n_bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_plain_python_reading(spark, data_root, odd_dir, folder):
    path = (odd_dir if folder == "odd" else f"{data_root}/{folder}") + "/user_lines.parquet"
    n_bad = _check_table(spark, path)
    assert n_bad > 0
    rejects = rejected_lines(spark.read.parquet(path))
    assert rejects.count() == n_bad


def test_edge_lines(spark):
    base = ["7", "  ann ", "Wizard", "Happy", "2024-01-02 03:04:05.678"] + ["1", "2", "3.5"] + [""] * 5 + ["2024-02-29", "", "4", "5", "true", "", ""] + [""] * 15
    assert len(base) == 35

    def line(fields):
        return "\t".join(fields)

    cases = {
        1: line(base),  # valid, trailing fields empty
        2: line(base[:34]),  # 34 fields
        3: line(base + [""]),  # 36 fields
        4: "",  # empty line
        5: line(["abc"] + base[1:]),  # non-numeric id
        6: line(base[:4] + ["2024-02-30 01:02:03.500"] + base[5:]),  # impossible date
        7: line(base[:4] + ["2024-02-03 01:02:03"] + base[5:]),  # no fraction
        8: line(base[:4] + ["2024-02-03T01:02:03.000"] + base[5:]),  # T separator
        9: line(base) + "\r",  # trailing carriage return
        10: line(base[:5] + ["x"] + base[6:]),  # bad level
        11: line(base[:17] + ["yes"] + base[18:]),  # bad boolean
        12: line(["99999999999999999999"] + base[1:]),  # id too large for a long
    }
    df = spark.createDataFrame([(k, dt.date(2024, 1, 2), v) for k, v in cases.items()], "line_id long, snapshot_date date, line string")
    got = {r["line_id"]: r for r in parse_records(df).collect()}
    valid = {k for k, r in got.items() if r["parse_error"] is None}
    assert valid == {1, 9}
    assert got[1]["name"] == "  ann " and got[1]["gold"] == 3.5 and got[1]["is_premium"] is True
    assert got[1]["updated_at"] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert got[9]["attr_35"] is None
    assert valid_records(df).count() == 2


def test_rows_out_equal_lines_in_and_filters_push_down(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/user_lines.parquet")
    parsed = parse_records(lines)
    assert parsed.count() == lines.count()
    wizards = parsed.where(F.col("job") == "Wizard").select("user_id")
    plan = wizards._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<line:string>" in plan
