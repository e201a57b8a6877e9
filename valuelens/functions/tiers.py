"""Rule-based customer tiers over 1-5 recency, frequency and spend scores.

Rules are tried in order and the first whose bounds all hold wins.  A rule is
``(rule_order, tier, r_min, r_max, f_min, f_max, m_min, m_max)``; ``None``
means no bound.  Rule tables are small configuration tables, so they are
compiled into one CASE expression that every executor evaluates in generated
code, never joined against the customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard tier rules, first match wins:
#   1 Champions            r >= 4, f >= 4, m >= 4
#   2 Loyal Customers      f >= 4, m >= 4
#   3 Potential Loyalists  r >= 3, f <= 2
#   4 At-Risk              r <= 2, f >= 3, m >= 3
#   5 Lost                 anything else
DEFAULT_TIER_RULES: list[tuple] = [
    (1, "Champions", 4, None, 4, None, 4, None),
    (2, "Loyal Customers", None, None, 4, None, 4, None),
    (3, "Potential Loyalists", 3, None, None, 2, None, None),
    (4, "At-Risk", None, 2, 3, None, 3, None),
    (5, "Lost", None, None, None, None, None, None),
]

TIER_NAMES = [rule[1] for rule in DEFAULT_TIER_RULES]

RULE_COLUMNS = ["rule_order", "tier", "r_min", "r_max", "f_min", "f_max", "m_min", "m_max"]

# A rule table is configuration; refuse anything that is clearly not.
MAX_RULES = 1000


def _condition(rule: Sequence, r: Column, f: Column, m: Column) -> Column:
    cond = F.lit(True)
    for value, lo, hi in ((r, rule[2], rule[3]), (f, rule[4], rule[5]), (m, rule[6], rule[7])):
        if lo is not None:
            cond = cond & (value >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (value <= F.lit(int(hi)))
    return cond


def _ordered(rules: Iterable[Sequence]) -> list[Sequence]:
    return sorted(rules, key=lambda rule: rule[0])


def rule_match(r: Column, f: Column, m: Column, rules: Iterable[Sequence] = DEFAULT_TIER_RULES):
    """Return ``(rule_order, tier)`` columns of the first matching rule, null
    when none matches."""
    order_expr = None
    tier_expr = None
    for rule in _ordered(rules):
        cond = _condition(rule, r, f, m)
        if order_expr is None:
            order_expr = F.when(cond, F.lit(int(rule[0])))
            tier_expr = F.when(cond, F.lit(rule[1]))
        else:
            order_expr = order_expr.when(cond, F.lit(int(rule[0])))
            tier_expr = tier_expr.when(cond, F.lit(rule[1]))
    if order_expr is None:
        return F.lit(None).cast("int"), F.lit(None).cast("string")
    return order_expr, tier_expr


def tier_of(r: Column, f: Column, m: Column, rules: Iterable[Sequence] = DEFAULT_TIER_RULES) -> Column:
    """The tier name of the first matching rule."""
    return rule_match(r, f, m, rules)[1]


def rules_from_table(rule_table: DataFrame) -> list[tuple]:
    """Read a rule table into rule tuples, refusing oversized tables."""
    rows = rule_table.select(*RULE_COLUMNS).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"a tier rule table may hold at most {MAX_RULES} rules")
    return [tuple(row) for row in rows]


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    """The three scores as text, e.g. '544'."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
