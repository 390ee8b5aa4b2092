import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from plumecast.functions import clock
from plumecast.functions.aqi import (
    CONTIGUOUS_BREAKPOINTS,
    GAPPED_BREAKPOINTS,
    aqi_of,
    category_of,
)
from plumecast.functions.metrics import correlation, regression_metrics
from plumecast.functions.numeric import round_half_even
from plumecast.operators.forecasts import forecast_cards, with_alerts
from tests.builders import make_df, moment, reference_aqi, collect_sorted

NAN = float("nan")


def apply_to_values(spark, function, values, data_type="double"):
    df = make_df(
        spark, ({"i": i, "x": x} for i, x in enumerate(values)), f"i int, x {data_type}"
    )
    return [
        row["y"]
        for row in collect_sorted(df.withColumn("y", function(F.col("x"))), "i")
    ]


def test_aqi_at_breakpoint_boundaries(spark):
    gapped_and_contiguous = {
        -1.0: (500, 500),
        0.0: (0, 0),
        0.6: (2, 2),
        3.0: (12, 12),
        10.0: (42, 41),
        12.0: (50, 50),
        12.03: (500, 50),
        12.05: (500, 50),
        12.06: (500, 51),
        12.1: (51, 51),
        35.45: (500, 100),
        55.45: (500, 150),
        100.0: (174, 174),
        150.45: (500, 200),
        250.5: (301, 301),
        350.5: (401, 401),
        500.4: (500, 500),
        math.inf: (500, 500),
        NAN: (None, None),
        None: (None, None),
    }
    actual = apply_to_values(
        spark,
        lambda x: F.array(aqi_of(x, GAPPED_BREAKPOINTS), aqi_of(x)),
        gapped_and_contiguous,
    )
    assert list(map(tuple, actual)) == list(gapped_and_contiguous.values())


@pytest.mark.parametrize("scale", [GAPPED_BREAKPOINTS, CONTIGUOUS_BREAKPOINTS])
def test_aqi_matches_reference_implementation(spark, scale):
    values = [hundredths / 100 for hundredths in range(-100, 60_001)]
    actual = apply_to_values(spark, lambda x: aqi_of(x, scale), values)
    assert actual == [reference_aqi(value, scale) for value in values]


def test_contiguous_aqi_is_non_decreasing_in_pm2_5(spark):
    actual = apply_to_values(spark, aqi_of, np.linspace(0, 600, 5_000).tolist())
    assert actual == sorted(actual)


def test_category_upper_bounds_are_inclusive(spark):
    values = [-1, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 9_999, None]
    markers = apply_to_values(
        spark, lambda aqi: category_of(aqi, "marker"), values, "bigint"
    )
    assert markers == [*"🟢🟢🟡🟡🟠🟠🔴🔴🟣🟣⚫⚫", None]
    assert apply_to_values(spark, category_of, values[::2], "bigint") == [
        "Good",
        "Moderate",
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
        None,
    ]


def test_rounds_ties_to_even(spark):
    values = [100.5, 101.5, -0.5, -1.5, 2.4999, NAN, None]
    assert apply_to_values(spark, round_half_even, values) == [
        100,
        102,
        0,
        -2,
        2,
        None,
        None,
    ]


def test_calendar_fields_are_utc_with_monday_as_zero(spark):
    timestamps = [-86_401, -1, 0, 1_709_251_199, 1_709_251_200, 1_793_707_200]
    actual = apply_to_values(
        spark,
        lambda s: F.array(*clock.calendar_fields(s).values()),
        timestamps,
        "bigint",
    )
    assert actual == [
        [t.hour, t.day, t.month, t.weekday()] for t in map(moment, timestamps)
    ]


def test_out_of_range_timestamps_return_null(spark):
    timestamps = [0, 2**62, -(2**63)]
    assert apply_to_values(spark, clock.utc_date, timestamps, "bigint") == [
        date(1970, 1, 1),
        None,
        None,
    ]
    assert apply_to_values(spark, clock.instant, timestamps, "bigint") == [
        moment(0),
        None,
        None,
    ]


def test_cyclical_encoding_is_exact_at_quarter_periods(spark):
    actual = apply_to_values(
        spark, lambda x: F.array(*clock.cyclical_fields(x, x).values()), [6, 12], "int"
    )
    assert actual == [[0.0, -1.0, 1.0, 0.0], [0.0, 1.0, 0.0, -1.0]]


def make_predictions_df(spark, *predictions):
    return spark.createDataFrame(
        [predictions], "pred_day1 double, pred_day2 double, pred_day3 double"
    )


@pytest.mark.parametrize(
    ("days", "worst_day", "level", "message"),
    [
        (
            (140.0, 159.6, 160.4),
            2,
            "error",
            "Health Alert: AQI is expected to reach 'Unhealthy' levels (in 2 days, predicted AQI "
            "160). Consider limiting outdoor activity during this period.",
        ),
        (
            (150.5, 101.0, 90.0),
            1,
            "warning",
            "AQI is expected to reach 'Unhealthy for Sensitive Groups' levels (tomorrow, "
            "predicted AQI 150). Sensitive groups should take precautions.",
        ),
        (
            (20.0, 30.0, 100.5),
            3,
            "success",
            "Air quality is expected to remain at safe levels over the next 3 days.",
        ),
        ((20.0, None, 400.0), None, None, None),
        ((NAN, 20.0, 20.0), None, None, None),
    ],
)
def test_alert_uses_earliest_worst_day(spark, days, worst_day, level, message):
    alert = with_alerts(make_predictions_df(spark, *days)).first()
    assert (alert.worst_day, alert.alert_level, alert.message) == (
        worst_day,
        level,
        message,
    )


def test_missing_prediction_produces_card_with_nulls(spark):
    cards = collect_sorted(
        forecast_cards(make_predictions_df(spark, 50.5, NAN, 612.0)), "horizon"
    )
    assert [
        (card["day_label"], card["forecast_aqi"], card["tint"]) for card in cards
    ] == [
        ("Tomorrow", 50, "#e8f5e9"),
        ("In 2 Days", None, None),
        ("In 3 Days", 612, "#fce4ec"),
    ]


def make_actual_predicted_df(spark, actual, prediction):
    rows = [(float(a), float(p)) for a, p in zip(actual, prediction, strict=True)]
    return spark.createDataFrame(rows, "actual double, prediction double")


@pytest.mark.parametrize(
    ("actual", "prediction", "expected"),
    [
        ([1, 2, 3], [1, 2, 5], (math.sqrt(4 / 3), 2 / 3, -1.0)),
        ([4], [1], (3.0, 3.0, None)),
        ([0.1] * 3, [0.1] * 3, (0.0, 0.0, 1.0)),
        ([2, 2], [1, 3], (1.0, 1.0, 0.0)),
    ],
)
def test_regression_metrics(spark, actual, prediction, expected):
    metrics = (
        make_actual_predicted_df(spark, actual, prediction)
        .agg(*regression_metrics())
        .first()
    )
    assert tuple(metrics) == pytest.approx(expected)


def test_regression_metrics_match_mllib(spark):
    sample_df = make_actual_predicted_df(
        spark, *np.random.default_rng(0).normal(100, 30, (2, 200))
    )
    for name, value in sample_df.agg(*regression_metrics()).first().asDict().items():
        evaluator = RegressionEvaluator(labelCol="actual", metricName=name)
        assert value == pytest.approx(evaluator.evaluate(sample_df))


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([1, 2, 3], [0.3, 0.2, 0.1], -1.0),
        ([1, 2, 3], [0.1] * 3, None),
        ([1], [2], None),
    ],
)
def test_correlation_requires_nonzero_variance_in_both_columns(
    spark, left, right, expected
):
    result_df = make_actual_predicted_df(spark, left, right).agg(
        correlation(F.col("actual"), F.col("prediction"))
    )
    assert result_df.first()[0] == pytest.approx(expected)
