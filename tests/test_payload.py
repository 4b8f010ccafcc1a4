"""JSON fallback helpers agree with Python's truth and integer rules on generated values."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from infraflow.functions import payload as P

SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-10**12, max_value=10**12),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9).map(lambda x: round(x, 3)),
    st.sampled_from(["", "0", "4", "4.0", " 7 ", "abc", "true", "no", "1.5"]))
VALUES = st.one_of(SCALARS, st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.just("k"), st.integers(0, 1)))


def _py_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return int(f) if f == int(f) and v.strip() not in ("",) else None
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=60))
def test_truthy_and_int_match_python(spark, values):
    rows = [(i, json.dumps({"a": v})) for i, v in enumerate(values)] + [(len(values), "{}")]
    df = spark.createDataFrame(rows, "i int, doc string")
    p = P.parse_object(F.col("doc"))
    out = {r.i: (r.t, r.n) for r in df.select("i", P.truthy(P.field(p, "a")).alias("t"),
                                              P.int_of(P.field(p, "a")).alias("n")).collect()}
    for i, v in enumerate(values):
        assert out[i][0] == bool(v), (v, out[i])
        if not isinstance(v, bool) and not (isinstance(v, str) and v.strip().lower() in ("true", "no")):
            assert out[i][1] == _py_int(v), (v, out[i])
    assert out[len(values)] == (False, None)


def test_or_chain_skips_falsy(spark):
    df = spark.createDataFrame([('{"a": "", "b": 0, "c": "x"}',), ('{"a": null}',), ('{"b": "5"}',)], "doc string")
    p = P.parse_object(F.col("doc"))
    got = [tuple(r) for r in df.select(P.text_or(p, ["a", "b", "c"], "d"), P.int_or(p, ["a", "b"], 3)).collect()]
    assert got == [("x", 3), ("d", 3), ("5", 5)]


def test_exponents_become_plain_decimals(spark):
    rows = [("1e3", "1000"), ("1.5e10", "15000000000"), ("-0.25e1", "-2.5"), ("4.0", "4"), ('"1e3"', "1e3"), ("100", "100")]
    got = spark.createDataFrame(rows, "j string, want string").selectExpr("parse_json(j) AS v", "want")
    assert all(r.got == r.want for r in got.select("want", P.plain_text_of(P.ref("v")).alias("got")).collect())
