"""Tests for the CLI and for table export and import."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from stallbook.cli import build_parser, main
from stallbook.sources.external import External, import_table
from stallbook.sources.releases import open_tables
from stallbook.sources.tables import CUSTOMERS, FACTS, LOAD_LOG, MART, SOURCE_ORDERS
from tests.market import minimal_market
from tests.support import collect_sorted


def test_end_to_end_from_source_export_to_mart_dump(spark, tmp_path, capsys):
    market = (
        minimal_market().fact().source_customer(1).source_order(1, created="2024-02-02")
    )
    tables_dir = market.write(tmp_path / "tables")
    warehouse_dir = str(tmp_path / "warehouse")
    mart_dir = str(tmp_path / "mart")
    main(["init", tables_dir, warehouse_dir])
    main(["rebuild", warehouse_dir, mart_dir, "--run-id", "first"])
    main(
        [
            "nightly",
            tables_dir,
            warehouse_dir,
            mart_dir,
            "--batch-time",
            "2025-03-01T03:00",
            "--on-conflict",
            "fail",
        ]
    )
    main(["backfill", warehouse_dir, mart_dir, "2024-02", "2024-02"])
    main(["dump", mart_dir, MART.name, str(tmp_path / "out"), "--format", "json"])
    main(["query", "check_warehouse_keys", warehouse_dir])

    stdout = capsys.readouterr().out
    assert "f_order: 1 accepted, 0 quarantined, 1 inserted, 0 updated" in stdout
    assert "surplus_rows" in stdout
    assert collect_sorted(spark.read.json(str(tmp_path / "out")), "report_period") == [
        ("2024-01",),
        ("2024-02",),
    ]
    assert collect_sorted(
        open_tables(spark, mart_dir).read(LOAD_LOG), "string(load_dttm)"
    ) == [("2023-01-01",), ("2025-03-01",)]


def test_stream_command_processes_available_input_and_exits(spark, odd_dir, tmp_path):
    main(["stream-customers", f"{odd_dir}/staged_customers.parquet", str(tmp_path)])
    assert not open_tables(spark, str(tmp_path)).read(CUSTOMERS).isEmpty()


def test_query_accepts_command_line_parameters(spark, odd_dir, capsys):
    main(
        [
            "query",
            "category_demand_forecast",
            odd_dir,
            "--set",
            "first_month=2024-08-01",
            "--set",
            "months=1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2024-08" in stdout
    assert "2024-09" not in stdout
    with pytest.raises(SystemExit, match="first_month, months"):
        main(["query", "category_demand_forecast", odd_dir, "--set", "weeks=1"])


def test_query_does_not_overwrite_existing_output(spark, odd_dir, tmp_path):
    command = [
        "query",
        "source_profile",
        odd_dir,
        "--output",
        str(tmp_path / "profile"),
    ]
    main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 20


@pytest.mark.parametrize(
    "arguments",
    ["", "query nothing here", "load only_one", "--conf novalue repair here"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(arguments.split())


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
@pytest.mark.parametrize(
    "table", [SOURCE_ORDERS, CUSTOMERS], ids=lambda table: table.name
)
def test_edge_case_rows_round_trip_through_dump_and_import(
    spark, odd_dir, tmp_path, table, file_format
):
    dump_dir = str(tmp_path / "dump")
    import_dir = str(tmp_path / "copy")
    main(["dump", odd_dir, table.name, dump_dir, "--format", file_format])
    main(["import", dump_dir, table.name, import_dir, "--format", file_format])
    assert collect_sorted(open_tables(spark, import_dir).read(table)) == collect_sorted(
        open_tables(spark, odd_dir).read(table)
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "text", ["id,load_dttm\n1,yesterday\n", "number,load_dttm\n1,2024-01-01\n"]
)
def test_import_rejects_file_with_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "log.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        import_table(
            spark,
            External("csv", str(tmp_path / "log.csv")),
            LOAD_LOG,
            str(tmp_path / "copy"),
        )
    assert not open_tables(spark, str(tmp_path / "copy")).tables


def test_jdbc_read_of_large_table_requires_partition_column(spark):
    with pytest.raises(ValueError, match="partitionColumn"):
        External("jdbc", "f_order", {"url": "jdbc:unused"}).read(spark, FACTS)
