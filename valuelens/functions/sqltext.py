"""Text fragments for the reference SQL that states what some jobs return.

The reference SQL runs on an embedded engine over the same tables and is used
by the test-suite to check the Spark jobs.  These helpers spell the exact
rounding rules once, so every reference statement rounds the same way.
"""

from __future__ import annotations


def half_up_ratio(num: str, den: str, dp: int) -> str:
    """SQL for ``num / den`` of two integers rounded to ``dp`` places, halves
    away from zero, as a double; null when ``den`` is 0 or null."""
    a = f"CAST(({num}) AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    scale = 10**dp
    return (
        f"(CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))) AS DOUBLE)"
        f" / {float(scale)} END)"
    )


def half_even(x: str, dp: int) -> str:
    """SQL for rounding the double ``x`` to ``dp`` places, halves to even, in
    binary floating point."""
    scale = float(10**dp)
    return f"(round_even(CAST(({x}) AS DOUBLE) * {scale}, 0) / {scale})"


def half_even_ratio(num: str, den: str, dp: int) -> str:
    """SQL for ``num / den`` of two integers rounded to ``dp`` places, halves
    to even, as a double; null when ``den`` is 0 or null."""
    a = f"(abs(CAST(({num}) AS HUGEINT)) * {10**dp})"
    b = f"abs(CAST(({den}) AS HUGEINT))"
    sign = f"(sign(CAST(({num}) AS HUGEINT)) * sign(CAST(({den}) AS HUGEINT)))"
    q = f"({a} // {b})"
    rest2 = f"(2 * ({a} - {q} * {b}))"
    up = f"(CASE WHEN {rest2} > {b} OR ({rest2} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL ELSE "
        f"CAST({sign} * ({q} + {up}) AS DOUBLE) / {float(10**dp)} END)"
    )


def cents(x: str) -> str:
    """SQL for a 2 dp money amount as exact whole cents."""
    return f"CAST(CAST(({x}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"
