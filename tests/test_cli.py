"""The command-line runner lists jobs and runs one into a Parquet folder."""

import os

from logweave import cli


def test_every_listed_job_is_callable():
    found = cli.jobs()
    assert len(found) >= 60 and all(callable(f) for f in found.values())


def test_runs_a_job_into_parquet(spark, data_root, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    assert "word_count_totals" in capsys.readouterr().out
    out = str(tmp_path / "totals")
    assert cli.main(["word_count_totals", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["word", "count"]
