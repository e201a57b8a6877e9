"""Scoring of the cleaned delivery against its reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from valuelens.plans import delivery as P

CASES = [
    (P.clean_orders_rfm_scoring_from_tables, P.CLEAN_ORDERS_RFM_SCORING_SQL),
    (P.tier_summary_rounded_from_tables, P.TIER_SUMMARY_ROUNDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_two_table_sets_in_one_session(spark, tables_small, tables_mid, scratch_dir):
    """Scoring one delivery and then another in the same session gives each
    its own result, although both write the same output folders."""
    folders = {"clean_path": f"{scratch_dir}/clean", "scores_path": f"{scratch_dir}/scores"}
    first = P.tier_summary_rounded_from_tables(spark, tables_small, **folders).collect()
    second = P.tier_summary_rounded_from_tables(spark, tables_mid, **folders)
    assert_same(second, duck(tables_mid), P.TIER_SUMMARY_ROUNDED_SQL)
    assert first != second.collect()
