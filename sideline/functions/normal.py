"""The standard normal distribution as Column expressions.

Spark has no error function, so the distribution function uses the
Abramowitz and Stegun 26.2.17 polynomial (absolute error below 7.5e-8),
made exactly 0.5 at zero and symmetric, so equal ratings give equal
probabilities. The quantile uses Acklam's rational approximation (relative
error below 1.2e-9).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17 constants.
AS_P = 0.2316419
AS_B = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]

# Acklam's inverse normal coefficients, in the published order.
ACKLAM_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
            1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
ACKLAM_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
            6.680131188771972e01, -1.328068155288572e01]
ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
            -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
            3.754408661907416e00]
ACKLAM_LOW = 0.02425

# Rating points per standard deviation of the rating curve: 200 * sqrt(2).
RATING_SCALE = 200.0 * math.sqrt(2.0)


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(x: Column) -> Column:
    """Phi(x); null stays null."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * ax)
    poly = t * _horner(list(reversed(AS_B)), t)
    tail = F.exp(-ax * ax / 2.0) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(x == 0, F.lit(0.5)).when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_quantile(p: Column) -> Column:
    """Phi^-1(p) for 0 < p < 1; null outside."""
    q_low = F.sqrt(-2.0 * F.log(p))
    low = _horner(ACKLAM_C, q_low) / (_horner(ACKLAM_D, q_low) * q_low + 1.0)
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_horner(ACKLAM_C, q_high) / (_horner(ACKLAM_D, q_high) * q_high + 1.0)
    q = p - 0.5
    r = q * q
    central = _horner(ACKLAM_A, r) * q / (_horner(ACKLAM_B, r) * r + 1.0)
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p < ACKLAM_LOW, low)
        .when(p > 1 - ACKLAM_LOW, high)
        .otherwise(central)
    )


def win_probability(rating: Column, opponent: Column, advantage: Column | float = 0.0) -> Column:
    """Expected score of a side rated ``rating`` (plus ``advantage``) against ``opponent``."""
    return normal_cdf((rating + advantage - opponent) / F.lit(RATING_SCALE))
