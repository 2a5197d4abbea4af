"""Tests for distributing code to Spark workers."""

from __future__ import annotations

from footfall import runtime
from footfall.llm import tasks
from footfall.sources import files


def test_worker_py_file_survives_scratch_cleanup(spark, monkeypatch):
    py_files = []
    monkeypatch.setattr(tasks, "_supplied_applications", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    with runtime.short_lived_scratch():
        tasks.prepare_workers(spark)
    assert files.exists(spark, py_files[0])
