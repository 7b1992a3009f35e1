"""Column functions checked on generated values against plain Python."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st

from cityzones.functions.text import double_text
from cityzones.functions.zoning import classify_zone

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=1, max_size=200))
def test_double_text_round_trips_without_exponent(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, s in zip(xs, [r[0] for r in df.select(double_text("x")).collect()]):
        assert "E" not in s and "." in s, s
        assert float(s) == x or (x == 0 and float(s) == 0)


def _zone(w, o, dom, foreign, t):
    def r(v):
        return round(v, 9)

    gap = r(abs(w - o))
    small = t is not None and gap <= r(t)
    if small and dom < foreign:
        return "tourist"
    if r(w) > r(o) or small:
        return "business"
    return "residential"


profile = st.tuples(
    st.floats(0, 100, allow_nan=False).map(lambda v: round(v * 4) / 4),
    st.floats(0, 100, allow_nan=False).map(lambda v: round(v * 4) / 4),
    st.integers(0, 5),
    st.integers(0, 5),
    st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda v: round(v * 4) / 4)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(profile, min_size=1, max_size=100))
def test_zone_rule_matches_its_statement(spark, rows):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "w double, o double, dom long, f long, t double")
    zone = classify_zone(F.col("w"), F.col("o"), F.col("dom"), F.col("f"), F.col("t"))
    got = [r[0] for r in df.select(zone).collect()]
    assert got == [_zone(*r) for r in rows]
