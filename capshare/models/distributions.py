"""Tail probabilities of the t and F distributions, intended for the few test statistics of a fitted model."""

from __future__ import annotations

import math
from itertools import count


def t_two_sided(t: float, df: float) -> float:
    """Return the two-sided p-value of ``t`` under Student's t distribution with ``df`` degrees of freedom."""
    return f_upper_tail(t * t, 1, df)


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """Return P(F >= ``f``) for the F distribution with ``df1`` and ``df2`` degrees of freedom."""
    if f <= 0:
        return 1.0
    odds = df1 * f / df2
    if odds > (df1 + 2) / (df2 + 2):
        return _incomplete_beta(df2 / 2, df1 / 2, odds)
    return 1 - _incomplete_beta(df1 / 2, df2 / 2, 1 / odds)


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at x = 1 / (1 + odds) by continued fraction (DLMF 8.17.22)."""
    x = 1 / (1 + odds)
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        lentz_c = 1 + term / lentz_c or 1e-300
        lentz_d = 1 / (1 + term * lentz_d or 1e-300)
        fraction *= lentz_c * lentz_d
        if step % 2 and not abs(lentz_c * lentz_d - 1) > 1e-14:
            break
    return math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    ) / (a * fraction)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # With billions of rows, subtracting the two large log-gammas causes catastrophic cancellation; use Stirling's series.
    total = a + b
    log_gamma_diff = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(total) - 1)
        - small / (12 * large * total)
    )
    return math.lgamma(small) - log_gamma_diff
