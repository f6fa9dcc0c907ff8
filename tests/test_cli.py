"""The command-line entry runs a job by name with typed parameters."""

import pytest

from trendline import __main__ as cli


def test_parse_value():
    assert cli.parse_value("20") == 20 and cli.parse_value("0.5") == 0.5 and cli.parse_value("sports") == "sports"


def test_unknown_job():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_runs_a_job(spark, sf001, tmp_path):
    out = tmp_path / "top"
    assert cli.main(["top_trends", "--folder", sf001, "--set", "n=3", "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 3
