import pytest

from tests.builders import product, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tillstream import cli
from tillstream.plans.registry import discover_queries
from tillstream.schemas import CATALOG_SCHEMA, CHECKOUT_SCHEMA


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_command_prints_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_query_command_writes_full_result(spark, sample_shop, tmp_path):
    output_path = str(tmp_path / "months")
    cli.main(
        ["query", "sales_by_month", "--data", sample_shop, "--output", output_path]
    )
    assert_matches_sql(spark.read.parquet(output_path), sample_shop, "sales_by_month")


def test_produce_stream_and_dashboard_end_to_end(spark, tmp_path, capsys):
    checkout = ("t-1", "P-1", 3, "ana", "2025-04-23 09:15:00", "cash")
    write_table(tmp_path, "checkouts", [checkout], CHECKOUT_SCHEMA)
    write_table(tmp_path, "phone_catalog", [product("P-1")], CATALOG_SCHEMA)
    workspace_args = ["--workspace", str(tmp_path / "workspace")]
    output_path = str(tmp_path / "panels")

    cli.main(["produce", "--data", str(tmp_path), *workspace_args])
    cli.main(["produce", "--data", str(tmp_path), "--resume", *workspace_args])
    cli.main(
        [
            "stream",
            "sales",
            "--start",
            "earliest",
            "--once",
            "--monitor",
            "300",
            *workspace_args,
        ]
    )
    assert capsys.readouterr().out.count("current") == 5

    cli.main(["dashboard", "--output", output_path, *workspace_args])
    labels = ["Alpha – 100.0%", "cash – 100.0%", "9:00 - 10:00", None]
    panels = spark.read.parquet(output_path).select("label", "total_sales")
    assert_rows_equal(panels, [(label, 300.0) for label in labels])


def test_stream_command_exits_when_required_data_option_is_missing(tmp_path):
    with pytest.raises(SystemExit, match="--data"):
        cli.main(["stream", "sales_per_variant", "--workspace", str(tmp_path)])
