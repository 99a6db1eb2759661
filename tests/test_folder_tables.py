"""Streams over tables that are folders of files, and over empty ones."""

from __future__ import annotations

import pytest

from cellar.sources.tables import read_table
from cellar.streaming import counts, echo, ingest

JOBS = {
    "ingest": ingest.camera_event_ingest,
    "range scan": ingest.ingested_camera_range_scan,
    "key counts": counts.record_key_running_count,
    "camera counts": counts.running_count_by_camera,
    "echo": echo.socket_line_echo,
}


@pytest.fixture(scope="module")
def folders(spark, tables, tmp_path_factory):
    """The two streamed tables as folders of three files, and without rows."""
    base = tmp_path_factory.mktemp("tables")
    for name in ("camera_records", "text_lines"):
        table = read_table(spark, tables("sf0.001"), name)
        table.repartition(3).write.parquet(f"{base}/split/{name}.parquet")
        table.limit(0).write.parquet(f"{base}/empty/{name}.parquet")
    return base


@pytest.mark.parametrize("job", JOBS)
def test_folder_equals_file(spark, tables, folders, job):
    rows = lambda d: sorted(map(tuple, JOBS[job](spark, d).collect()), key=repr)
    assert rows(f"{folders}/split") == rows(tables("sf0.001")) != []


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(spark, folders, job):
    assert JOBS[job](spark, f"{folders}/empty").collect() == []


def test_preview_of_folder(spark, folders, capsys):
    assert echo.preview_sink(spark, f"{folders}/split").count() > 0
    assert echo.preview_sink(spark, f"{folders}/empty").count() == 0
