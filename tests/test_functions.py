import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from leadline.functions.ratios import Rounding, band, percent, ratio, unit_cost
from leadline.functions.sql import literal, is_in
from leadline.functions.statistics import gamma_quantile, log_gamma
from leadline.functions.text import contains_any, strip


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@pytest.fixture(scope="module")
def fractions(spark):
    return spark.range(400 * 400).selectExpr("id div 400 AS n", "id % 400 + 1 AS d")


def test_literals_round_trip_through_sql(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "100% _",
        "${spark.master}",
        "\\u0041",
        "ação\n🦷",
        "--",
        "",
    ]
    inputs = [*texts, None, True, -3, 1e-7, Decimal("10.5"), date(2026, 7, 21)]
    inputs.append(datetime(2026, 3, 8, 2, 30, 0, 1))
    assert evaluate(spark, *map(literal, inputs)) == inputs


def test_is_in_empty_list_is_false_and_propagates_null(spark):
    assert evaluate(spark, is_in("1", []), is_in("int(NULL)", [])) == [False, None]


def test_half_even_rounds_like_python(fractions):
    rounded_df = fractions.selectExpr(
        "n",
        "d",
        percent("n", "d", Rounding.HALF_EVEN),
        ratio("n", "d", Rounding.HALF_EVEN),
        ratio("n", "d", Rounding.HALF_EVEN, digits=0),
    )
    for n, d, *actual in rounded_df.collect():
        assert actual == [round(100 * n / d, 1), round(n / d, 1), round(n / d, 0)], (
            n,
            d,
        )


def test_half_up_rounds_the_exact_ratio(fractions):
    for n, d, actual in fractions.selectExpr(
        "n", "d", ratio("n", "d", Rounding.HALF_UP)
    ).collect():
        assert actual == float(
            (Decimal(n) / d).quantize(Decimal("0.1"), ROUND_HALF_UP)
        ), (n, d)


def test_undefined_ratios_are_null(spark):
    undefined = [
        ratio("1", d, rounding) for d in ("0", "-1") for rounding in (None, *Rounding)
    ]
    undefined += [unit_cost("0", "3"), unit_cost("-5", "3"), unit_cost("5", "0")]
    assert set(evaluate(spark, *undefined)) == {None}


def test_band_thresholds_are_inclusive(spark):
    bands = (band(rate, (25, 50)) for rate in ("25D", "25.1D", "50D", "double(NULL)"))
    assert evaluate(spark, *bands) == ["low", "middle", "high", "middle"]


@pytest.mark.parametrize(
    ("text", "patterns", "expected"),
    [
        ("AVALIAÇÃO\nde lentes", ["Avali%Lentes"], True),
        ("Lentes - Avaliação", ["Avali%Lentes"], False),
        ("CÓPIA", ["cópia"], True),
        ("COPIA", ["cópia"], False),
        ("MSG escala", ["[MSG", "MSG]"], False),
        ("anything", [], False),
        (None, [], None),
    ],
)
def test_contains_any(spark, text, patterns, expected):
    assert evaluate(spark, contains_any(f"string({literal(text)})", patterns)) == [
        expected
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\u00a0\tAna  Lu \u2003\n", " \n", "\u200bAna"]
    stripped = evaluate(spark, *(strip(literal(text)) for text in texts))
    assert stripped == ["Ana  Lu", "", "\u200bAna"]


def test_log_gamma(spark):
    points = [1e-6, 0.5, 1.0, 2.0, 17.3, 1e9]
    actual = evaluate(spark, *(log_gamma(literal(point)) for point in points))
    assert actual == pytest.approx(
        [math.lgamma(point) for point in points], rel=1e-12, abs=1e-8
    )


@pytest.mark.parametrize("probability", [0.05, 0.95])
def test_gamma_quantile_matches_poisson_upper_tail(spark, probability):
    shapes = [1, 2, 40, 41, 500]
    means = evaluate(
        spark, *(gamma_quantile(str(shape), probability) for shape in shapes)
    )
    for shape, mean in zip(shapes, means, strict=True):
        partial_sum = sum(Decimal(mean) ** k / math.factorial(k) for k in range(shape))
        assert float(1 - partial_sum * Decimal(-mean).exp()) == pytest.approx(
            probability, abs=1e-4
        )
