import pytest

from tradeflow.__main__ import main, parse_params
from tradeflow.plans.catalog import REPORTS


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "top_partners" in capsys.readouterr().out.split()


def test_params_are_json():
    assert parse_params(['products=["Bark", null]', "year=2021"]) == {"products": ["Bark", None], "year": 2021}
    with pytest.raises(SystemExit):
        parse_params(["products"])


def test_run_writes_parquet(spark, tiny_dir, scratch):
    out = f"{scratch}/top"
    assert main(["top_partners", tiny_dir, out, "--param", "k=3"]) == 0
    df = spark.read.parquet(out)
    assert df.agg({"rank": "max"}).first()[0] == 3


def test_catalog_covers_every_plan():
    assert len(REPORTS) == len(set(REPORTS.values()))
