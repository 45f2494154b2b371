"""The command-line runner lists the jobs and runs one."""

from reelhouse.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"top_films", "build_warehouse", "stream_payment_rollup"} <= set(listed)


def test_runs_a_job_into_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_films", sf0001, "--out", out])
    assert 0 < spark.read.parquet(out).count() <= 5
