"""Tests for streaming and incremental jobs with restarts, replays and late-arriving data."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from cupel import Job, KeyFilter, Lake, Mart, Refinement, Source, load_log
from cupel.ratings.feed import update_series_summary
from cupel.sources.datasets import SCHEMAS
from cupel.streaming import catalog, extraction, ratings
from cupel.streaming.ledger import append_new_rows, get_day_partitions
from cupel.streaming.plumbing import read_stream, small_state_session
from tests.support import assert_rows, data_files, make_df, settings, write_files

FEED_SCHEMA = SCHEMAS["rating_changes"]
MARCH = datetime(2025, 3, 1, 12)
APRIL = datetime(2025, 4, 5, 12)
NEXT_DAY = datetime(2025, 3, 2, 12)

FIRST_BATCH = [
    (1, "a", "upsert", "7.0", "10", MARCH, MARCH),
    (2, "b", "delete", None, None, NEXT_DAY, NEXT_DAY),
    (3, None, "upsert", "5", "1", MARCH, MARCH),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    FIRST_BATCH[2],
    (4, "b", "upsert", "9.0", "20", MARCH, APRIL),
    (5, "a", "upsert", "8.0", "30.5", APRIL, APRIL),
]


@pytest.fixture
def episodes(spark):
    return make_df(
        spark,
        "series_id string, episode_id string",
        [("s", "a"), ("s", "b"), ("t", "b")],
    )


@pytest.fixture
def follow_feed(spark, lake, tmp_path):
    """Stream the feed in two runs, simulating a crash between the first batch's write and commit.

    The second run reads its new data in two micro-batches. On each run, ``start_query`` receives
    the streaming DataFrame and a fresh ``Lake``, so only persisted state survives the restart.
    """

    def run_with_restart(start_query) -> None:
        for num_files, rows in enumerate((FIRST_BATCH, SECOND_BATCH), 1):
            for commit_file in Path(lake.root.uri).glob("_progress/**/commits/*"):
                commit_file.unlink()
            landing_dir = str(tmp_path / "feed")
            make_df(spark, FEED_SCHEMA, rows).coalesce(1).repartition(
                num_files
            ).write.parquet(landing_dir, "append")
            feed = read_stream(
                spark, landing_dir, "parquet", FEED_SCHEMA, {"maxFilesPerTrigger": 1}
            )
            start_query(feed, Lake(spark, lake.root.uri)).awaitTermination()

    return run_with_restart


def table(lake: Lake, name: str = "result"):
    return lake.table("silver", "feed", name)


def test_late_upsert_does_not_restore_deleted_title(lake, follow_feed):
    follow_feed(lambda feed, lake: ratings.upsert_latest_ratings(feed, table(lake)))
    assert_rows(table(lake).read(), [("a", 5, APRIL, 8.0, 30)])


def test_changes_are_ingested_exactly_once(lake, follow_feed):
    follow_feed(
        lambda feed, lake: ratings.ingest_changes(
            feed, table(lake), table(lake, "invalid")
        )
    )
    valid_df = table(lake).read().select("change_id", "is_late")
    assert_rows(valid_df, [(1, False), (2, False), (4, True), (5, False)])
    assert_rows(table(lake, "invalid").read().select("change_id"), [(3,)])


def test_daily_quality_checks_count_duplicate_deliveries(lake, follow_feed):
    follow_feed(lambda feed, lake: ratings.check_daily(feed, table(lake)))
    expected = [(MARCH.date(), 4, 2, 0, 0, False), (APRIL.date(), 2, 0, 0, 0, True)]
    assert_rows(table(lake).read(), expected)


@pytest.mark.alone
def test_small_state_session_overrides_only_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        session = small_state_session(spark, 2)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (session, spark)] == [
        "2",
        "8",
    ]


def test_late_changes_are_counted_once_by_event_date(lake, follow_feed, episodes):
    def start_query(feed, lake):
        return ratings.count_series_activity(
            feed, episodes, table(lake, "ledger"), table(lake)
        )

    follow_feed(start_query)
    assert_rows(
        table(lake).read(),
        [
            ("s", date(2025, 3, 1), 2, 0, 2),
            ("s", date(2025, 3, 2), 0, 1, 1),
            ("s", date(2025, 4, 5), 1, 0, 1),
            ("t", date(2025, 3, 1), 1, 0, 1),
            ("t", date(2025, 3, 2), 0, 1, 1),
        ],
    )


def test_extraction_keeps_duplicate_rows_but_skips_replayed_batches(
    spark, lake, follow_feed
):
    keys_df = make_df(spark, "tconst string", [("a",), ("a",), (None,)])
    follow_feed(
        lambda feed, lake: extraction.extract_by_key(feed, keys_df, table(lake))
    )
    stored_df = (
        table(lake)
        .read()
        .filter("_ingested_at IS NOT NULL AND _source_file LIKE '%/feed/%'")
    )
    assert_rows(stored_df.select("change_id"), [(1,), (1,), (5,)])


def test_incremental_job_ingests_new_files_and_refreshes_silver_and_gold(
    lake, tmp_path
):
    shops = Source(
        "shops", "shops/*.tsv.gz", schema="shop string", where="shop != 'closed'"
    )
    sales = Source(
        "sales",
        "sales/*.csv",
        "csv",
        schema="shop string, amount string",
        key_filter=KeyFilter("shops", "shop"),
        trace_files=True,
        silver=Refinement(casts={"amount": "int"}),
    )
    by_file = Mart(
        "by_file", "SELECT _source_file, sum(amount) AS total FROM sales GROUP BY 1"
    )
    input_dir = write_files(
        tmp_path / "in", {"shops/1.tsv.gz": "shop\nnorth\nclosed\n"}
    )
    job = Job("shop", [shops, sales], [by_file], input_dir)
    for number in (1, 2):
        new_files = {f"sales/{number}.csv": f"shop,amount\nnorth,{number}\nclosed,9"}
        write_files(tmp_path / "in", new_files)
        run = extraction.run_job_incrementally(job, ["shops", "sales"], lake)
    loads_df = load_log(lake, "shop").filter(f"run_id = '{run.run_id}'")[
        "layer", "row_count"
    ]
    assert_rows(loads_df, [("bronze", 1), ("silver", 2), ("gold", 2)])
    assert_rows(
        lake.read("gold", "shop", "by_file"), [("sales/1.csv", 1), ("sales/2.csv", 2)]
    )


def test_late_or_invalid_page_does_not_overwrite_existing_work(spark, lake, tmp_path):
    def make_page_json(collected_at: str, score: int, genres=()) -> str:
        record = {
            "id": 1,
            "start_date": {"year": 2000},
            "average_score": score,
            "genres": genres,
        }
        return json.dumps(
            {"file_path": collected_at, "coletado_utc": collected_at, "data": [record]}
        )

    batches = [
        {
            "anime/year_1.json": make_page_json("2025-06", 80),
            "manga/year_1.json": make_page_json("2025-03", 10),
        },
        {
            "anime/year_2.json": make_page_json("2025-03", 70)
            + "\n"
            + make_page_json("2025-07", 90, [None]),
            "manga/year_2.json": make_page_json("2025-06", 20),
            "manga/side.json": make_page_json("2025-09", 30),
        },
    ]
    for files in batches:
        pages = catalog.read_page_streams(
            spark, write_files(tmp_path / "landing", files)
        )
        catalog.upsert_latest_works(pages, table(lake)).awaitTermination()
    assert_rows(
        table(lake).read().select("kind", "average_score"),
        [("anime", 80), ("manga", 20)],
    )


def test_series_summary_updates_only_affected_series_and_is_idempotent(
    spark, lake, episodes
):
    summary_table = table(lake)
    ratings_table = table(lake, "ratings")

    def apply_changes(*changes) -> dict:
        update_series_summary(
            summary_table, ratings_table, episodes, make_df(spark, FEED_SCHEMA, changes)
        )
        return {row.series_id: row for row in summary_table.read().collect()}

    first = apply_changes(SECOND_BATCH[2])
    second = apply_changes(FIRST_BATCH[0])
    assert second["t"] == first["t"]
    assert second["s"][:4] == ("s", 2, 8.0, 30)
    apply_changes(FIRST_BATCH[1])
    assert [row[:4] for row in apply_changes(SECOND_BATCH[2]).values()] == [
        ("s", 1, 7.0, 10)
    ]


def test_batch_does_not_read_unaffected_partitions(spark, lake):
    def apply_change(change: tuple) -> None:
        batch_df = make_df(spark, FEED_SCHEMA, [change])
        episodes_df = make_df(
            spark, "series_id string, episode_id string", [("s", "a"), ("t", "b")]
        )
        update_series_summary(
            table(lake), table(lake, "ratings"), episodes_df, batch_df
        )
        dated_df = batch_df.selectExpr("change_id", "date(published_at) AS day")
        append_new_rows(
            table(lake, "ledger"), dated_df, ["change_id"], get_day_partitions(dated_df)
        )

    apply_change(FIRST_BATCH[0])
    # Corrupt the existing files so that any attempt to read them fails.
    existing_files = data_files(lake.root)
    for path in existing_files:
        path.write_text("not Parquet")
    apply_change(SECOND_BATCH[2])
    assert len(existing_files) == 3 == len(data_files(lake.root) - existing_files)
    assert existing_files < data_files(lake.root)
