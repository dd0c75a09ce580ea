"""SQL expressions for ratios, rounding modes and threshold-based grading."""

from enum import Enum

from leadline.functions.sql import label, literal


class Rounding(Enum):
    """Rounding mode for a ratio. Thresholds apply after rounding, so it can change the outcome."""

    HALF_UP = "half_up"
    """On the exact ratio of two integers: 93/4 gives 23.3."""

    HALF_EVEN = "half_even"
    """On the binary value of the nearest double, like Python's ``round``: 93/4 gives 23.2."""


def ratio(
    numerator: str, denominator: str, rounding: Rounding | None = None, digits: int = 1
) -> str:
    """Return the quotient as a double, or null unless the denominator is positive."""
    quotient = f"(double({numerator}) / double({denominator}))"
    if rounding is Rounding.HALF_UP:
        quotient = _round_half_up(numerator, denominator, digits)
    elif rounding is Rounding.HALF_EVEN:
        quotient = _round_half_even(quotient, digits)
    return f"if(({denominator}) > 0, {quotient}, NULL)"


def percent(numerator: str, denominator: str, rounding: Rounding | None = None) -> str:
    """Return the ratio as an uncapped percentage, rounded to one decimal if ``rounding`` is set."""
    return ratio(f"100 * ({numerator})", denominator, rounding)


def unit_cost(
    spend: str, units: str, rounding: Rounding | None = None, digits: int = 1
) -> str:
    """Return spend per unit, or null unless both are positive; zero spend is not a usable cost."""
    return f"if(({spend}) > 0, {ratio(spend, units, rounding, digits)}, NULL)"


def zero_if_null(value: str) -> str:
    """Coalesce null to zero, for views that display undefined ratios as zero."""
    return f"coalesce({value}, 0D)"


def band(rate: str, thresholds: tuple[float, float]) -> str:
    """Bucket a rate as ``low``, ``middle`` or ``high``.

    Rates at or below the first threshold are ``low``, and rates at or above the second are
    ``high``. Everything else, including null, is ``middle``.
    """
    low, high = map(literal, thresholds)
    return label(
        (f"{rate} <= {low}", "low"), (f"{rate} >= {high}", "high"), otherwise="middle"
    )


def grade(rate: str, thresholds: tuple[tuple[str, float], ...], otherwise: str) -> str:
    """Return the grade of the first ``(grade, threshold)`` pair whose threshold the rate meets."""
    branches = (
        (f"{rate} >= {literal(threshold)}", name) for name, threshold in thresholds
    )
    return label(*branches, otherwise=otherwise)


def _round_half_up(numerator: str, denominator: str, digits: int) -> str:
    scale = 10**digits
    scaled_quotient = (
        f"({2 * scale} * ({numerator}) + ({denominator})) div (2 * ({denominator}))"
    )
    return f"double({scaled_quotient}) / {scale}"


def _round_half_even(value: str, digits: int) -> str:
    if digits == 0:
        return f"rint({value})"
    if digits != 1:
        raise ValueError("half-even rounding is to whole units or to one decimal")
    # bround() uses the decimal representation, so it treats 0.15 as a tie although the double is
    # slightly smaller. Multiplying by 8 and by 2 is exact, so the midpoint comparison is exact too.
    midpoint = f"(floor({value} * 10) + 0.5D)"
    offset_sign = f"signum({value} * 8 - {midpoint} + {value} * 2)"
    return f"rint({midpoint} + {offset_sign} / 4) / 10"
