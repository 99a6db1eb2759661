"""Whole jobs over a folder of input tables: ``job(spark, tables_dir) -> DataFrame``."""

from cellar.plans import camera_reports, store_jobs

__all__ = ["camera_reports", "store_jobs"]
