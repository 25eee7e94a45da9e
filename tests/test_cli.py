"""The command-line runner knows every job and writes its result."""

from isobar import cli


def test_cli_runs_a_job(spark, data_root, scratch):
    assert len(cli.JOBS) >= 65
    cli.main(["district_lookup", f"{data_root}/sf0.001", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
