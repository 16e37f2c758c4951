"""Tests for the bundled jobs' audit and quarantine tables, idempotency and restarts."""

from pyspark.sql import functions as F

from cupel import check_log, load_log
from cupel.catalog import collection
from cupel.catalog import queries as catalog
from cupel.catalog.works import read_pages, flatten_records, build_works
from cupel.quality import queries as quality
from cupel.ratings import queries as ratings
from cupel.titles import queries as titles
from tests.support import assert_rows, data_folder, tuples


def test_report_import_is_idempotent(spark, lake, odd_tables):
    first_import = tuples(quality.run_report_import(spark, str(odd_tables), lake))
    assert first_import
    assert_rows(quality.run_report_import(spark, str(odd_tables), lake), first_import)


def test_replayed_merge_matches_full_load(spark, lake, odd_tables):
    catalog.catalog_incremental_merge(spark, str(odd_tables), lake)
    pages_df = read_pages(spark, str(odd_tables))
    table = lake.table("silver", "catalog", "works")
    earlier_pages_df, _ = collection.split_pages_by_date(
        pages_df, catalog.SECOND_COLLECTION_DATE
    )
    collection.merge_records(table, flatten_records(earlier_pages_df))
    assert_rows(table.read(), tuples(build_works(pages_df)))


def test_rejected_records_are_quarantined_intact_and_reconcile_with_works(
    spark, lake, odd_tables
):
    catalog.silver_reject_reasons(spark, str(odd_tables), lake)
    pages_df = read_pages(spark, str(odd_tables))
    lineage_cols = ["kind", "file_path", "position"]
    rejected_df = lake.read("quarantine", "catalog", "records").select(
        *lineage_cols, "record.title.native"
    )
    valid_df = build_works(pages_df).select(*lineage_cols, "title_native")
    assert_rows(
        rejected_df.union(valid_df),
        tuples(flatten_records(pages_df).select(*lineage_cols, "title_native")),
    )


def test_check_results_are_logged_for_rejected_delivery(spark, lake):
    published_df = ratings.quality_gate_publish(
        spark, str(data_folder("sf0.001")), lake
    )
    assert_rows(published_df.select("delivery").distinct(), [(1,)])
    runs_df = (
        check_log(lake, "ratings")
        .groupBy("run_id")
        .agg(F.count("*"), F.bool_and("passed"))
    )
    assert_rows(runs_df.drop("run_id"), [(3, True), (3, False)])


def test_restart_resumes_from_bronze_table_of_failed_run(spark, lake, odd_tables):
    titles.restart_after_gate_stop(spark, str(odd_tables), lake)
    loads_df = (
        load_log(lake, "episodes").orderBy("run_id", "layer").select("layer", "status")
    )
    assert list(map(tuple, loads_df.collect())) == [
        ("bronze", "ok"),
        ("silver", "rejected"),
        ("gold", "ok"),
        ("silver", "ok"),
    ]
