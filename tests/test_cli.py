"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import tempfile

from ladle.cli import jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "customer_spend" in listed and "stream_hourly_order_windows" in listed
    assert len(jobs()) >= 89


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="ladle-cli-") + "/spend"
    assert main(["run", "customer_spend", data_dir("sf0.001"), "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).columns == ["customer_id", "total_spent"]
