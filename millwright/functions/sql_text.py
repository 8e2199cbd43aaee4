"""Exact rounding for the reference SQL.

DuckDB divides decimals into doubles, so ``round(a / b, p)`` can land on the
wrong side of a tie. ``round_ratio_sql`` writes the same quotient with
integer arithmetic on the unscaled values, rounding half away from zero, so the
reference SQL states the exact value the reports promise.
"""

from __future__ import annotations


def round_ratio_sql(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0, times: int = 1) -> str:
    """SQL for round(times * num / den, places), half away from zero; null when den is 0 or null.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands
    (0 for integers).
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {times}"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    k = den_scale - num_scale + places
    if k >= 0:
        n = f"({n}) * {10 ** k}"
    else:
        d = f"({d}) * {10 ** (-k)}"
    step = "1" if places == 0 else f"0.{'0' * (places - 1)}1"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(30,0)) * {step} END)"
