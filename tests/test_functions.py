"""Test the rounding, metric and time helpers against exact Python arithmetic."""

import itertools
import math
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.functions.metrics import estimated_gold_spent, player_kda
from matchlake.functions.rounding import round_scaled_ratio
from matchlake.functions.times import MAX_EPOCH, epoch_month, format_epoch


def round_half_away_from_zero(value: Fraction) -> int:
    return (1 if value >= 0 else -1) * math.floor(abs(value) + Fraction(1, 2))


def evaluate_expression(spark, expression, **inputs):
    """Evaluate the expression for each row of the input columns (equal-length integer lists)."""
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in inputs.items()}
    )
    return [
        value for (value,) in spark.createDataFrame(table).select(expression).collect()
    ]


def assert_ratios_are_exact(spark, pairs):
    numerators, denominators = zip(*pairs)
    expected = [
        round_half_away_from_zero(Fraction(100 * n, d)) if d else None for n, d in pairs
    ]
    assert (
        evaluate_expression(
            spark, round_scaled_ratio("n", "d", 100), n=numerators, d=denominators
        )
        == expected
    )


def test_small_ratios_round_half_away_from_zero(spark):
    assert_ratios_are_exact(
        spark, list(itertools.product(range(-45, 46), range(-41, 42)))
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**62), 2**62), st.integers(200, 10**13)), min_size=20
    )
)
def test_large_numerators_round_without_overflow(spark, pairs):
    assert_ratios_are_exact(spark, pairs)


def test_kda(spark):
    kills, deaths, assists = zip(
        (20, 40, 3), (10, 0, 5), (3, None, 1), (None, 1, 1), (3, 8, 10)
    )
    kdas = evaluate_expression(
        spark, player_kda(), kills=kills, deaths=deaths, assists=assists
    )
    assert kdas == [0.58, 15.0, None, None, 1.63]


def test_estimated_gold_spent_matches_floor_division(spark):
    gold_earned = [*range(-50, 400), 5 * (2**31 - 1)]
    expected = [gold * 85 // 100 for gold in gold_earned]
    assert (
        evaluate_expression(spark, estimated_gold_spent(), gold_earned=gold_earned)
        == expected
    )


def test_format_epoch_uses_utc_during_session_dst_transition(spark):
    seconds = [0, 1_710_037_800, MAX_EPOCH]
    assert evaluate_expression(spark, format_epoch(F.col("s")), s=seconds) == [
        "1970-01-01 00:00:00",
        "2024-03-10 02:30:00",
        "9999-12-31 23:59:59",
    ]


def test_epoch_month_is_null_when_out_of_range(spark):
    seconds = [-1, 1_709_251_199, 1_709_251_200, MAX_EPOCH + 1, 2**62]
    months = evaluate_expression(spark, epoch_month(F.col("s")), s=seconds)
    assert months == [None, "2024-02", "2024-03", None, None]
