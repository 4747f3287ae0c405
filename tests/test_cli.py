"""The command line runs a job and writes its result."""

from __future__ import annotations

from marketlens.__main__ import main
from marketlens.jobs import JOBS


def test_cli_writes_a_report(spark, sf0001, scratch):
    out = f"{scratch}/top"
    assert main(["top_states", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cli_passes_parameters(spark, sf0001, scratch):
    out = f"{scratch}/months"
    assert main(["monthly_trend", sf0001, "--out", out, "--param", "min_year=2018"]) == 0
    assert min(r.month for r in spark.read.parquet(out).collect()) >= "2018-01"


def test_catalogue_names_plain_jobs():
    assert "top_states" in JOBS and "batch_ingest" in JOBS
    assert all(callable(job) for job in JOBS.values())
