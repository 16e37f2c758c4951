"""Tests for detecting foreign keys, spelling variants and distribution shift in raw data."""

from cupel.quality import queries
from cupel.quality.discovery import (
    distribution_shift,
    infer_foreign_keys,
    find_spelling_variants,
)
from tests.support import assert_rows, data_folder, make_df, run_sql, tuples


def test_foreign_keys_reference_only_nearly_unique_columns(spark):
    shops_df = spark.range(10).selectExpr("id AS shop", "'open' AS state")
    sales_df = spark.range(50).selectExpr("id % 5 + 6 AS seller", "'open' AS status")
    foreign_keys_df = infer_foreign_keys({"shops": shops_df, "sales": sales_df})
    assert_rows(foreign_keys_df, [("sales.seller", "shops.shop", 5, 4, 0.8, True)])


def test_preferred_join_keys_point_from_child_to_parent(spark):
    preferred_df = queries.suggest_join_keys(spark, str(data_folder("sf0.001"))).filter(
        "preferred"
    )
    key_pairs = set(tuples(preferred_df.select("referring", "referenced")))
    assert ("title_principals.nconst", "name_basics.nconst") in key_pairs
    assert ("title_episode.tconst", "title_basics.tconst") in key_pairs
    assert not key_pairs & {pair[::-1] for pair in key_pairs}


def test_variants_map_to_most_common_spelling(spark):
    variants_by_label = {
        "Sci-Fi": ["sci fi", "SCIFI "],
        "Épico": ["epico", "Épico"],
        "Drama": [],
    }
    labels = [
        None,
        "Dramas",
        *variants_by_label,
        *variants_by_label,
        *(v for variants in variants_by_label.values() for v in variants),
    ]
    df = make_df(spark, "genre string", [(label,) for label in labels])
    assert_rows(
        find_spelling_variants({"works": df}),
        [
            ("works", "genre", variant, 1, name, 2)
            for name in variants_by_label
            for variant in variants_by_label[name]
        ],
    )


def test_variant_labels_are_counted_over_full_tables(spark, odd_tables, empty_tables):
    report_rows = tuples(queries.label_variant_report(spark, str(odd_tables)))
    sql = "SELECT title_type, count(*) AS n FROM title_basics WHERE title_type ILIKE 'movie'"
    canonical, variant = run_sql(
        odd_tables, f"{sql} GROUP BY 1 ORDER BY n DESC, 1"
    ).to_pylist()
    assert (
        "title_basics",
        "title_type",
        *variant.values(),
        *canonical.values(),
    ) in report_rows
    assert all(row[2].strip().lower() == row[4].strip().lower() for row in report_rows)
    assert tuples(queries.label_variant_report(spark, str(empty_tables))) == []


def test_distribution_shift_is_total_variation_distance(spark):
    schema = "same string, moved string"
    baseline_df = make_df(spark, schema, [("a", "x"), (None, "y")])
    current_df = make_df(
        spark, schema, [("a", "x"), ("a", None), (None, None), (None, None)]
    )
    expected = [("same", 2, 4, 0, 0, 0.0), ("moved", 2, 4, 1, 1, 0.75)]
    assert_rows(distribution_shift(baseline_df, current_df), expected)
