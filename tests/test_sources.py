"""Readers and writers: delivered CSV files and CSV round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from valuelens.plans.quality import validate_delivery
from valuelens.sources.order_files import read_delivered_csv, read_order_csv
from valuelens.sources.tables import FEED_SCHEMA, ORDER_FIELDS, read_csv, write_csv


def _write(path: str, text: str, when: dt.datetime) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_read_delivered_csv(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # made-up delivery files with awkward fields: quoted line break, spaces, missing values
    _write(str(folder / "orders_a.csv"),
           'customer_id,order_id,order_date,order_value,order_status\n'
           ' 12,1,2024-01-02,10.00,completed\n'
           '13,2,,NA,"multi\nline"\n'
           '14.0,3,01/02/2024,$5,Cancelled \n',
           dt.datetime(2024, 1, 3, 4, 5))
    _write(str(folder / "orders_b.csv"),
           'customer_id,order_id,order_date,order_value,order_status\n'
           '15,4,2024-01-05 06:07:08,-1.5,shipped\n',
           dt.datetime(2024, 1, 6, 0, 0))
    rows = read_delivered_csv(spark, str(folder), ORDER_FIELDS).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in rows] == [("orders_a.csv", 2), ("orders_a.csv", 3),
                                                         ("orders_a.csv", 5), ("orders_b.csv", 2)]
    assert rows[0].customer_id == " 12" and rows[1].order_status == "multi\nline"
    assert rows[1].order_date is None and rows[1].order_value == "NA"
    assert rows[2].order_status == "Cancelled "
    assert rows[0].received_at == dt.datetime(2024, 1, 3, 4, 5)
    assert rows[3].received_at == dt.datetime(2024, 1, 6)


@pytest.mark.parametrize("split", ["128m", "40", "7"])
def test_records_span_lines_and_splits(spark, tmp_path, split):
    # made-up deliveries: columns in another order, quotes, blank lines, CRLF, a file cut short
    long = "\n".join(["a line, with \"\"quotes\"\""] * 9)
    _write(str(tmp_path / "a.csv"), f'note,order_id,till,customer_id\n"{long}",1,7,11\n\n"",2,7,12\n,3\n  x ,4,"7",13\n', dt.datetime(2024, 1, 3))
    _write(str(tmp_path / "b.csv"), '"order_id","note"\r\n"5","one\r\n\r\ntwo"\r\n\r\n6,5" wide\r\n7,"ends here', dt.datetime(2024, 1, 3))
    _write(str(tmp_path / "c.csv"), "order_id,note\n", dt.datetime(2024, 1, 3))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    rows = read_delivered_csv(spark, str(tmp_path), ["order_id", "customer_id", "note"]).orderBy("order_id").collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [tuple(r)[:5] for r in rows] == [
        ("1", "11", long.replace('""', '"'), "a.csv", 2),
        ("2", "12", "", "a.csv", 12),
        ("3", None, None, "a.csv", 13),
        ("4", "13", "  x ", "a.csv", 14),
        ("5", None, "one\r\n\r\ntwo", "b.csv", 2),
        ("6", None, '5" wide', "b.csv", 6),
        ("7", None, "ends here", "b.csv", 7),
    ]


def test_delivered_files_can_be_validated(spark, tmp_path):
    _write(str(tmp_path / "a.csv"), "order_id,order_status,customer_id,order_value,order_date\n1,shipped,2,3.50,2024-01-02\n", dt.datetime(2024, 1, 3))
    row = read_order_csv(spark, str(tmp_path)).first()
    assert tuple(row) == (2, 1, dt.datetime(2024, 1, 2), decimal.Decimal("3.50"), "shipped", None, "a.csv", 2, dt.datetime(2024, 1, 3))
    clean, report, _ = validate_delivery(read_delivered_csv(spark, str(tmp_path), ORDER_FIELDS))
    assert clean.count() == 1 and report.first()["row_count"] == 1


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [("1", "", None, " 2.50", "completed ", "f.csv", 2, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
            ("x,y", '"q"', "a\nb", "NA", None, "f.csv", 3, None)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, FEED_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.line_no) == sorted(df.collect(), key=lambda r: r.line_no)
    assert back.schema == FEED_SCHEMA


def test_written_scores_read_back(spark, tables_small):
    from compare import assert_same, duck
    from valuelens.plans import delivery

    got = delivery.scores_csv_roundtrip_from_tables(spark, tables_small)
    assert_same(got, duck(tables_small), delivery.SCORES_CSV_ROUNDTRIP_SQL)
    assert got.filter(F.col("rfm_cell").rlike("^[1-5]{3}$")).count() == got.count()


def test_reporting_views(spark, tables_small):
    from compare import assert_same, duck
    from valuelens.plans import scoring

    assert_same(scoring.reporting_views_from_tables(spark, tables_small), duck(tables_small),
                scoring.REPORTING_VIEWS_SQL)
    assert spark.table("rfm_scores").count() > 0


def test_catalog_ledger(spark, tables_small):
    from valuelens.sources.tables import LEDGER_SCHEMA, read_catalog_ledger, read_ledger

    read_ledger(spark, tables_small).createOrReplaceTempView("stored_orders")
    df = read_catalog_ledger(spark, "stored_orders")
    assert df.schema == LEDGER_SCHEMA and df.count() == read_ledger(spark, tables_small).count()
