from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from custlens.functions import dates, money, parsing
from custlens.functions.binning import QUARTILES, bin_label, min_max_scale
from custlens.functions.fractions import fraction_sort_key
from custlens.runtime import create_local_dataframe


def evaluate(spark, expression, values, ddl="x double"):
    records = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result
        for (result,) in create_local_dataframe(spark, records, ddl)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_exact_sum_is_independent_of_partitioning(spark, n_partitions):
    rng = random.Random(0)
    amounts = [Decimal(rng.randint(-(10**14), 10**14)).scaleb(-8) for _ in range(3000)]
    df = create_local_dataframe(
        spark, [(float(amount),) for amount in amounts] + [(None,)], "x double"
    )
    assert df.repartition(n_partitions).agg(money.exact_sum("x")).first()[0] == sum(
        amounts
    )


@pytest.mark.parametrize("digits", [3, 10, 14, 15])
def test_total_rounds_exact_sum_to_nearest_double(spark, digits):
    rng = random.Random(digits)
    upper_bound = 10**digits
    amounts = [
        Decimal(rng.randint(-upper_bound // 2, upper_bound)).scaleb(-8)
        for _ in range(8000)
    ]
    records = [(index % 200, float(amount)) for index, amount in enumerate(amounts)]
    totals = (
        create_local_dataframe(spark, records, "g int, x double")
        .groupBy("g")
        .agg(money.total("x"))
    )
    assert dict(totals.collect()) == {
        g: float(sum(amounts[g::200])) for g in range(200)
    }


def test_sums_handle_mixed_magnitudes_and_nulls(spark):
    assert evaluate(spark, money.total("x"), [1e15, 0.1, 0.2, 1e-8, -1e15]) == [
        0.30000001
    ]
    assert evaluate(spark, money.total("x"), [0.1, 0.2, -0.3]) == [0.0]
    assert evaluate(spark, money.total("x"), [1e300, 0.5]) == [1e300]
    assert evaluate(spark, money.total("x"), [None]) == [0.0]
    assert evaluate(spark, money.exact_sum("x"), [None]) == [None]


def test_rounded_product_keeps_eight_decimal_places(spark):
    pairs = [
        (3.0, 0.1),
        (0.5, 5e-8),
        (-0.5, 5e-8),
        (1e12, 2.5),
        (None, 1.0),
        (-2.0, 0.0),
    ]
    products = evaluate(
        spark, money.rounded_product("a", "b"), pairs, "a double, b double"
    )
    assert products == [0.3, 3e-8, -3e-8, 2.5e12, None, 0.0]


def test_exact_mean_is_identical_for_equal_ratios(spark):
    totals = [(Decimal("100.1"), 1), (Decimal("700.7"), 7), (Decimal(1), 0)]
    mean = money.exact_mean(F.col("total"), F.col("n"))
    assert evaluate(spark, mean, totals, f"total {money.MONEY_TYPE}, n bigint") == [
        100.1,
        100.1,
        None,
    ]


def test_elapsed_full_days_counts_24_hour_periods_and_ignores_dst(spark):
    intervals = [
        (datetime(2011, 12, 9, 12, 50), datetime(2011, 12, 11)),
        (datetime(2011, 3, 12, 12), datetime(2011, 3, 13, 12)),
        (datetime(2011, 3, 13, 2, 30), datetime(2011, 3, 14, 2, 45)),
        (datetime(2011, 1, 31, 23, 30), datetime(2011, 2, 1, 0, 10)),
    ]
    days = dates.elapsed_full_days(F.col("a"), F.col("b"))
    assert evaluate(spark, days, intervals, "a timestamp_ntz, b timestamp_ntz") == [
        1,
        1,
        1,
        0,
    ]


def test_calendar_months_between_counts_month_boundaries(spark):
    months = dates.calendar_months_between(
        dates.month_start("a"), dates.month_start("b")
    )
    intervals = [
        (date(2011, 1, 31), date(2011, 2, 1)),
        (date(2009, 12, 1), date(2011, 12, 31)),
    ]
    assert evaluate(spark, months, intervals, "a date, b date") == [1, 24]


def test_bin_label_assigns_edge_values_to_lower_bin(spark):
    label = bin_label(F.col("x"), [350, 400, 400], QUARTILES)
    values = [-1.0, 350.0, 350.01, 400.0, 400.01, None]
    assert evaluate(spark, label, values) == ["D", "D", "C", "C", "A", None]


@pytest.mark.parametrize("edges", [[1, 2], [3, 2, 1]])
def test_bin_label_rejects_invalid_edges(spark, edges):
    with pytest.raises(ValueError):
        bin_label(F.col("x"), edges, QUARTILES)


def test_min_max_scale_ranges_from_1_to_100(spark):
    assert evaluate(spark, min_max_scale(F.col("x"), 10, 30), [10.0, 20.0, 30.0]) == [
        1,
        50.5,
        100,
    ]
    assert evaluate(spark, min_max_scale(F.col("x"), 7, 7), [7.0, None]) == [1, None]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large_count = 10**12
    counts = [
        (large_count - 1, large_count, large_count),
        (large_count - 1, large_count - 1, large_count + 1),
        (1, 3, 7),
        (6, 9, 14),
        (1, 1, 1),
    ]
    assert (large_count - 1) / (large_count * large_count) == (large_count - 1) / (
        (large_count - 1) * (large_count + 1)
    )
    keys = evaluate(
        spark, fraction_sort_key("n", "a", "c"), counts, "n long, a long, c long"
    )
    exact_fractions = [Fraction(n, a * c) for n, a, c in counts]
    assert [sorted(keys).index(k) for k in keys] == [
        sorted(exact_fractions).index(f) for f in exact_fractions
    ]


def test_parse_number_accepts_only_finite_plain_decimals(spark):
    expected = {"6": 6.0, "-3.49": -3.49, "+.5": 0.5, "0" * 400 + "1": 1.0}
    expected |= dict.fromkeys(
        ["6d", "1e3", "Infinity", "NaN", "3,49", "6\n", "٣", "9" * 400]
    )
    numbers = evaluate(
        spark, parsing.parse_number(F.col("x")), list(expected), "x string"
    )
    assert numbers == list(expected.values())


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    expected = {
        "2011-03-13 02:30:00": datetime(2011, 3, 13, 2, 30),
        "3/7/2011 9:05": datetime(2011, 3, 7, 9, 5),
        "03/07/2011 09:05": datetime(2011, 3, 7, 9, 5),
    }
    expected |= dict.fromkeys(
        ["2011-02-30 09:00:00", "13/7/2011 9:05", "3/7/2011 24:00"]
    )
    expected |= dict.fromkeys(
        ["2011-03-07", "2011-03-07T09:05:00", "0000-01-01 00:00:00", "#"]
    )
    timestamps = evaluate(
        spark, parsing.parse_time(F.col("x")), list(expected), "x string"
    )
    assert timestamps == list(expected.values())
