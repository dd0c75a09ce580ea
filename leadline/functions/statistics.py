"""Special functions missing from Spark SQL, implemented as native expressions."""

import math
from statistics import NormalDist

from leadline.functions.sql import array_of, case_when, literal

_TABULATED_SHAPES = 40
_STIRLING_SHIFT = 6


def log_gamma(value: str) -> str:
    """Approximate the natural log of the gamma function of a positive value, to about 1e-8.

    Evaluates Stirling's series at a shifted argument, where it is accurate, then undoes the shift
    with the gamma recurrence relation.
    """
    shifted = f"(double({value}) + {_STIRLING_SHIFT})"
    rising_factorial = " * ".join(
        f"(double({value}) + {offset})" for offset in range(_STIRLING_SHIFT)
    )
    correction = f"(1D / 12 - (1D / 360 - 1D / 1260 / ({shifted} * {shifted})) / ({shifted} * {shifted})) / {shifted}"
    constant = literal(math.log(2 * math.pi) / 2)
    return f"(({shifted} - 0.5D) * ln({shifted}) - {shifted} + {constant} + {correction} - ln({rising_factorial}))"


def gamma_quantile(shape: str, probability: float) -> str:
    """Return a quantile of the unit-scale gamma distribution with integer shape; null for shape 0.

    Small shapes use a lookup table of exact values. Larger shapes use the Wilson-Hilferty
    approximation, which is within 0.01% at typical confidence levels.
    """
    lookup_table = array_of(
        _exact_quantile(k, probability) for k in range(1, _TABULATED_SHAPES + 1)
    )
    z = literal(NormalDist().inv_cdf(probability))
    approximation = (
        f"({shape}) * pow(1 - 1 / (9D * ({shape})) + {z} / (3 * sqrt({shape})), 3)"
    )
    return case_when(
        (f"({shape}) > {_TABULATED_SHAPES}", approximation),
        (f"({shape}) > 0", f"element_at({lookup_table}, int({shape}))"),
    )


def _exact_quantile(shape: int, probability: float) -> float:
    low, high = 0.0, 10.0 * (shape + 5)
    for _ in range(60):
        mid = (low + high) / 2
        poisson_cdf = sum(
            math.exp(k * math.log(mid) - mid - math.lgamma(k + 1)) for k in range(shape)
        )
        low, high = (mid, high) if 1 - poisson_cdf < probability else (low, mid)
    return high
