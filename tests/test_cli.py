"""The command-line runner writes a job's result as Parquet."""

import tempfile

from gamepulse.__main__ import available_jobs, main


def test_runner_lists_jobs_and_writes_a_result(spark, data_dir):
    jobs = available_jobs()
    assert "developer_ranking" in jobs and "page_triage" in jobs
    out = tempfile.mkdtemp(prefix="gamepulse-cli-") + "/releases"
    main(["releases_per_year", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
