"""Tests for job configuration and execution with per-layer quality gates."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from cupel import (
    GateFailure,
    Job,
    Mart,
    Refinement,
    SchemaMismatch,
    Source,
    check_job,
    check_log,
    job_from_mapping,
    load_job,
    load_log,
    run_job,
)
from cupel.__main__ import main
from cupel.plans.runner import query_tables
from cupel.quality import history
from cupel.quality.checks import in_range, not_null, unique
from tests.support import (
    assert_rows,
    data_files,
    final_plan,
    make_df,
    tuples,
    write_files,
)

SHOP = """
tables:
  - name: shops
    file: shops.tsv.gz
    filter: open = 'yes'
    select: [shop]
  - name: sales
    file: sales/*.csv
    format: csv
    trace_files: true
    join_filter: {table: shops, column: shop}
    silver:
      casts: {amount: int}
gold:
  - name: totals
    sql: |
      WITH sums AS (SELECT shop, sum(amount) AS total FROM sales GROUP BY shop)
      SELECT * FROM sums ORDER BY shop;
checks:
  - {layer: silver, table: sales, checks: [{type: range, column: amount, min: 0}]}
  - {layer: silver, table: sales, checks: [{type: unique, columns: [shop, amount]}]}
  - {layer: gold, table: totals, checks: [{type: not_empty}]}
"""


@pytest.fixture
def job_file(tmp_path):
    write_files(tmp_path, {"shop.yaml": "\ufeff" + SHOP})
    return tmp_path / "shop.yaml"


@pytest.fixture
def job(job_file):
    return load_job(job_file)


@pytest.fixture
def delivery(tmp_path_factory):
    def write_source_files(*amounts) -> str:
        sales = "shop,amount\nsouth,100\n" + "".join(
            f"north,{amount}\n" for amount in amounts
        )
        shops = "shop\topen\nnorth\tyes\nnorth\tyes\nsouth\tno\n"
        files = {"shops.tsv.gz": shops, "sales/may.csv": sales}
        return write_files(tmp_path_factory.mktemp("delivery"), files)

    return write_source_files


def test_run_writes_all_layers_and_rerun_overwrites_them(job, lake, delivery):
    run = run_job(replace(job, source_base=delivery(1, 2, 3)), lake)
    assert [
        (load["layer"], load["table_name"], load["row_count"]) for load in run.loads
    ] == [
        ("bronze", "shops", 2),
        ("bronze", "sales", 3),
        ("silver", "sales", 3),
        ("gold", "totals", 1),
    ]
    assert [result["rule"] for result in run.checks] == ["range", "unique", "not_empty"]

    run_job(replace(job, source_base="elsewhere"), lake, source_base=delivery(5))
    assert_rows(lake.read("gold", "shop", "totals"), [("north", 5)])
    [sale] = lake.read("bronze", "shop", "sales").collect()
    assert (sale.amount, sale._source_file) == (
        "5",
        "sales/may.csv",
    ) and sale._ingested_at

    loads_df = load_log(lake, "shop").filter("layer = 'silver'")
    drift_df = history.volume_drift(loads_df).select("row_count", "verdict")
    assert_rows(drift_df, [(3, "first"), (1, "drop")])
    assert_rows(history.freshness(loads_df).select("loads", "overdue"), [(2, False)])


def test_gate_failure_preserves_last_good_tables_and_is_logged(job, lake, delivery):
    run_job(job, lake, source_base=delivery(1), run_id="good")
    with pytest.raises(GateFailure, match=r"silver.sales range\(amount\)"):
        run_job(job, lake, source_base=delivery(-1, 7), run_id="bad")
    assert_rows(lake.read("silver", "shop", "sales").select("amount"), [(1,)])
    assert_rows(lake.read("gold", "shop", "totals"), [("north", 1)])
    assert not data_files(lake.root / "_staging")
    bronze_files = data_files(lake.root / "bronze")
    assert_rows(
        load_log(lake, "shop").filter("run_id = 'bad'").select("layer", "status"),
        [("bronze", "ok"), ("bronze", "ok"), ("silver", "rejected")],
    )
    failed_df = (
        check_log(lake, "shop")
        .filter("NOT passed")
        .select("run_id", "rule", "observed_min")
    )
    assert_rows(failed_df, [("bad", "range", -1.0)])

    shops, sales = job.sources
    filtered_sales = replace(sales, silver=replace(sales.silver, where="amount >= 0"))
    run_job(
        replace(job, sources=[shops, filtered_sales]), lake, layers=["gold", "silver"]
    )
    assert_rows(lake.read("gold", "shop", "totals"), [("north", 7)])
    assert data_files(lake.root / "bronze") == bronze_files


def test_lenient_job_records_failures_and_continues(job, lake, delivery):
    run = run_job(replace(job, strict=False), lake, source_base=delivery(-1, -1))
    assert [result["rule"] for result in run.failed_checks] == ["range", "unique"]
    assert_rows(lake.read("gold", "shop", "totals"), [("north", -2)])


def test_mart_error_blocks_publishing_its_layer_and_is_logged(job, lake, delivery):
    job = replace(job, marts=[*job.marts, Mart("broken", "SELECT absent FROM sales")])
    with pytest.raises(Exception, match="absent"):
        run_job(job, lake, source_base=delivery(1))
    assert not lake.table("gold", "shop", "totals").exists()
    gold_loads_df = (
        load_log(lake, "shop").filter("layer = 'gold'").select("table_name", "status")
    )
    assert_rows(gold_loads_df, [("totals", "rejected"), ("broken", "failed")])


def test_check_job_writes_only_check_results(job, lake, delivery):
    check_job(job, lake, source_base=delivery(2, 2))
    results_df = check_log(lake, "shop").select("rule", "passed")
    assert_rows(results_df, [("range", True), ("unique", False), ("not_empty", True)])
    assert data_files(lake.root) == data_files(lake.root / "audit")
    assert tuples(load_log(lake, "shop")) == []


def test_check_job_scans_source_once_and_isolates_check_errors(spark, lake):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    refinement = Refinement(select=["id", "10 div id AS share"])
    checks = [not_null("id"), in_range("share", 0, 10), unique("id"), unique("share")]
    layer_checks = {"bronze_checks": checks[::2], "silver_checks": checks}
    mart = Mart("copy", "SELECT * FROM numbers", checks[:1])
    job = Job(
        "job", [Source("numbers", "none", silver=refinement, **layer_checks)], [mart]
    )
    numbers_df = spark.range(0, 3, 1, 1).mapInArrow(count_scans, "id long")
    run = check_job(job, lake, inputs={"numbers": numbers_df})
    assert scan_count.value == 1 and len(run.checks) == 7
    assert [result["column_name"] for result in run.failed_checks] == ["share", "share"]
    assert all("DIVIDE_BY_ZERO" in result["error"] for result in run.failed_checks)


def test_backfill_overwrites_only_its_partitions_and_schema_check_rejects_new_columns(
    spark, lake
):
    def load_sales(schema: str, rows: list, **options) -> None:
        run_job(job, lake, inputs={"sales": make_df(spark, schema, rows)}, **options)

    source = Source(
        "sales", "none", slice_by=["year"], silver=Refinement(select=["year", "item"])
    )
    job = Job("shop", [source], allow_schema_change=False)
    load_sales("year int, item string", [(1, "stays"), (2, "goes"), (None, "goes")])
    unchanged_files = data_files(lake.root / "bronze/shop/sales/year=1")
    load_sales(
        "year int, item string", [(2, "new"), (None, "new"), (3, "new")], backfill=True
    )
    with pytest.raises(SchemaMismatch, match="added price"):
        load_sales("year int, item string, price int", [])

    assert unchanged_files and unchanged_files < data_files(lake.root / "bronze")
    expected = [(1, "stays"), (2, "new"), (None, "new"), (3, "new")]
    assert_rows(lake.read("silver", "shop", "sales"), expected)
    rejected_df = load_log(lake, "shop").filter("status = 'rejected'")
    assert_rows(rejected_df["layer", "added"], [("bronze", ["price"])])


def test_unknown_layers_and_inputs_are_rejected_before_writing(spark, job, lake):
    with pytest.raises(ValueError, match="unknown layers"):
        run_job(job, lake, layers=["platinum"])
    with pytest.raises(ValueError, match="no sources named"):
        run_job(job, lake, inputs={"refunds": spark.range(1)})
    assert not lake.root.exists()


def test_mart_sql_preserves_existing_temp_views(spark):
    session = spark.newSession()
    session.range(1).createTempView("numbers")
    query = "SELECT count(*), '{braces}' FROM numbers -- a closing comment"
    assert_rows(query_tables({"numbers": session.range(3)}, query), [(3, "{braces}")])
    assert session.table("numbers").count() == 1


def test_mart_sql_preserves_sort_order_and_supports_lateral_views(spark):
    query = "SELECT id + n AS x FROM numbers LATERAL VIEW explode(array(0, 5)) t AS n ORDER BY x"
    df = query_tables({"numbers": spark.range(2)}, query)
    assert [row.x for row in df.collect()] == [0, 1, 5, 6]
    assert "Sort [x" in final_plan(df)


SOURCE = {"name": "a", "file": "a.gz"}


@pytest.mark.parametrize(
    "declared, complaint",
    [
        ({"table": []}, "unknown keys in job"),
        ({"tables": [{"name": "a"}]}, "needs"),
        ({"tables": [SOURCE, SOURCE]}, "more than once"),
        ({"tables": [{**SOURCE, "name": "../a"}]}, "cannot name"),
        ({"tables": [{**SOURCE, "format": "xls"}]}, "unknown source format"),
        ({"tables": [{**SOURCE, "silver": {"cast": {}}}]}, "unknown keys in silver"),
        (
            {"tables": [{**SOURCE, "join_filter": {"table": "b", "column": "c"}}]},
            "before it",
        ),
        (
            {"tables": [SOURCE], "gold": [{"name": "b", "sql": "SELECT 1"}]},
            "no Silver table",
        ),
        (
            {"checks": [{"layer": "gold", "table": "b", "checks": []}]},
            "does not declare",
        ),
    ],
)
def test_invalid_job_config_is_rejected(declared, complaint):
    with pytest.raises(ValueError, match=complaint):
        job_from_mapping({"pipeline": "job", **declared})


def test_json_and_yaml_configs_load_same_job(tmp_path, job):
    write_files(tmp_path, {"shop.json": json.dumps(yaml.safe_load(SHOP))})
    assert load_job(tmp_path / "shop.json") == job


def test_cli_prints_run_summary_and_exits_nonzero_on_gate_failure(
    job_file, lake, delivery, capsys
):
    arguments = [
        "run",
        str(job_file),
        "--lake",
        lake.root.uri,
        "--source-base",
        delivery(-1),
    ]
    assert main([*arguments, "--layers", "bronze"], lake.spark) == 0
    assert "bronze.sales: ok, 1 rows" in capsys.readouterr().out
    assert main([*arguments, "--layers", "silver", "gold"], lake.spark) == 1
    assert "failed: silver.sales range(amount)" in capsys.readouterr().out
    assert main([*arguments, "--layers", "silver", "--lenient"], lake.spark) == 0


def test_cli_lists_bundled_jobs_without_spark_session():
    command = [sys.executable, "-m", "cupel", "list"]
    output = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    assert {"titles:", "catalog:", "credits:", "format_stats:"} <= set(output.split())


def test_cli_writes_bundled_report(lake, odd_tables):
    arguments = [
        "report",
        "format_stats",
        "--data",
        str(odd_tables),
        "--lake",
        lake.root.uri,
    ]
    assert main(arguments, lake.spark) == 0
    catalog_rows = tuples(lake.read("gold", "catalog", "format_stats"))
    assert (
        catalog_rows
        and tuples(lake.read("gold", "reports", "format_stats")) == catalog_rows
    )
