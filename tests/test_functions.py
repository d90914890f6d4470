"""Tests for column expressions: time arithmetic, monetary amounts and line formatting."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit

from tests.support import create_df
from tillstream.functions.clock import floor_to, hour_folder
from tillstream.functions.lines import (
    SINK_KINDS,
    format_line,
    line_fields,
    format_double,
)
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators import logs
from tillstream.session import overridden


def _evaluate_expression(spark, expression: Column, values, data_type: str) -> list:
    """Evaluate ``expression`` for each value, supplied as column ``x``."""
    return [
        row[0]
        for row in create_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def _reference_format_double(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    shortest = Decimal(repr(value))
    digits = "".join(map(str, shortest.as_tuple().digits)).strip("0")
    return (
        f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or 0}E{shortest.adjusted()}"
    )


def test_format_double_uses_shortest_representation(spark):
    rng = random.Random(3)
    values = [
        0.0,
        -0.0,
        5.0,
        -12.34,
        0.001,
        0.002,
        0.0004,
        9_999_999.99,
        1e7,
        1.25e7,
        0.1 + 0.2,
        1e15 - 1,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 15), 2) for _ in range(10_000)
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-20, 15) for _ in range(10_000)]
    assert _evaluate_expression(spark, format_double("x"), values, "double") == list(
        map(_reference_format_double, values)
    )


def test_round_cents_rounds_half_up_after_floating_point_scaling(spark):
    expected = {
        1.005: 1.0,
        0.125: 0.13,
        -0.125: -0.12,
        -0.005: 0.0,
        -0.0051: -0.01,
        12_500_000.254: 12_500_000.25,
    }
    assert _evaluate_expression(spark, round_cents("x"), expected, "double") == list(
        expected.values()
    )


def test_exact_sum_is_order_independent(spark):
    amounts = [9e14, *[0.01] * 100, -9e14]
    for permutation in (amounts, sorted(amounts), sorted(amounts, key=abs)):
        assert (
            create_df(spark, zip(permutation), "x double")
            .agg(round_cents(exact_sum("x")))
            .first()[0]
            == 1.0
        )


def test_floor_to_rounds_negative_timestamps_down(spark):
    expected = {
        -10_001: -20_000,
        -10_000: -10_000,
        -1: -10_000,
        0: 0,
        9_999: 0,
        10_000: 10_000,
    }
    assert _evaluate_expression(
        spark, floor_to("x", 10_000), expected, "bigint"
    ) == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_folder_uses_utc(spark, zone):
    expected = {
        -1: "1969-12-31--23",
        1_740_787_199_999: "2025-02-28--23",
        1_740_787_200_000: "2025-03-01--00",
    }
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert _evaluate_expression(
            spark, hour_folder("x"), expected, "bigint"
        ) == list(expected.values())


@pytest.mark.parametrize(
    ("sink", "kind"),
    [(sink, kind) for sink, kinds in SINK_KINDS.items() for kind in kinds],
)
def test_every_line_kind_round_trips(spark, sink, kind):
    values = {
        "user_id": " a amount=1.0 runningCount=2 é",
        "category": "x count=3 category=y\n",
        "amount": -0.0004,
        "event_time": -1,
        "window_start": -10_000,
        "window_end": 0,
        "txn_count": 2**63 - 1,
        "total": 1.25e7,
    }
    df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    parsed = logs.parse(
        df.select(lit(sink).alias("sink"), format_line(kind).alias("line"))
    ).first()
    assert parsed.kind == kind
    for name, value in values.items():
        assert parsed[name] == (value if name in line_fields(kind) else None)
