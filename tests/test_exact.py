"""Exact means and rounding against Python's exact arithmetic, and the shared work folder."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from almanac import session
from almanac.functions import exact_ratio, exact_ratio_rounded

SCHEMA = T.StructType([T.StructField("s", T.DecimalType(20, 2)),
                       T.StructField("n", T.LongType())])

cases = st.lists(
    st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(1, 5000)),
    min_size=1, max_size=200)


def _nearest(hundredths: int, n: int) -> float:
    q = Fraction(hundredths, 100 * n)
    return q.numerator / q.denominator   # int / int is correctly rounded in Python


@settings(max_examples=15, deadline=None)
@given(cases)
def test_exact_ratio_matches_python(spark, rows):
    # Ties are forced in as well: sums of n * x.xx5 hit exact halves.
    rows = rows + [(2 * n * ((h % 10**9) // 2) + n, 2 * n) for h, n in rows[:20]]
    df = spark.createDataFrame([(Decimal(h) / 100, n) for h, n in rows], SCHEMA)
    got = df.select(exact_ratio("s", "n").alias("near"),
                    exact_ratio_rounded("s", "n").alias("rounded")).collect()
    for (h, n), r in zip(rows, got):
        assert r["near"] == _nearest(h, n)
        assert r["rounded"] == _half_away(h, n)


def _half_away(h: int, n: int) -> float:
    """h / (100 n) rounded to two places, exact halves away from zero."""
    q = (2 * abs(h) + n) // (2 * n)
    return (-q if h < 0 else q) / 100


def test_rounding_is_half_away_from_zero(spark):
    rows = [(Decimal("80.10"), 4), (Decimal("-0.01"), 2), (Decimal("0.01"), 2),
            (Decimal("-0.03"), 6), (Decimal("0.00"), 3), (None, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(exact_ratio_rounded("s", "n")).collect()]
    assert got == [20.03, -0.01, 0.01, -0.01, 0.0, None]
    assert str(got[4]) == "0.0"


def test_shared_root_reads_the_checkpoint_setting(spark):
    root = session.shared_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-")
