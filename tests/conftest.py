"""Fixtures for the library tests (defined in spark_fixtures)."""

from spark_fixtures import data_root, scratch_dir, spark, tables_mid, tables_odd, tables_small

__all__ = ["data_root", "scratch_dir", "spark", "tables_mid", "tables_odd", "tables_small"]
