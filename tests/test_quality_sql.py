"""Validation and ledger jobs against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from valuelens.plans import quality as P

CASES = [
    (P.parse_raw_orders_from_tables, P.PARSE_RAW_ORDERS_SQL),
    (P.null_profile_from_tables, P.NULL_PROFILE_SQL),
    (P.date_format_check_from_tables, P.DATE_FORMAT_CHECK_SQL),
    (P.negative_value_check_from_tables, P.NEGATIVE_VALUE_CHECK_SQL),
    (P.invalid_statuses_from_tables, P.INVALID_STATUSES_SQL),
    (P.format_verdict_from_tables, P.FORMAT_VERDICT_SQL),
    (P.iqr_fences_from_tables, P.IQR_FENCES_SQL),
    (P.outlier_flags_from_tables, P.OUTLIER_FLAGS_SQL),
    (P.outlier_summary_from_tables, P.OUTLIER_SUMMARY_SQL),
    (P.validation_report_from_tables, P.VALIDATION_REPORT_SQL),
    (P.validate_clean_orders_from_tables, P.VALIDATE_CLEAN_ORDERS_SQL),
    (P.quarantine_orders_from_tables, P.QUARANTINE_ORDERS_SQL),
    (P.file_quality_report_from_tables, P.FILE_QUALITY_REPORT_SQL),
    (P.feed_dedup_from_tables, P.FEED_DEDUP_SQL),
    (P.late_arrivals_report_from_tables, P.LATE_ARRIVALS_REPORT_SQL),
    (P.distinct_statuses_from_tables, P.DISTINCT_STATUSES_SQL),
    (P.current_order_state_from_tables, P.CURRENT_ORDER_STATE_SQL),
    (P.ledger_duplicate_report_from_tables, P.LEDGER_DUPLICATE_REPORT_SQL),
    (P.ledger_quality_report_from_tables, P.LEDGER_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
