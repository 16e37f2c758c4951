"""Tests for the sequence, tag, change and graph operators against plain Python results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cupel.operators.changes import build_scd2_history
from cupel.operators.graphs import connected_components, bipartite_distances
from cupel.operators.ranking import top_per_group
from cupel.operators.sequences import find_sequence_gaps, add_running_totals_and_lags
from cupel.operators.summaries import union_tagged
from cupel.operators.tags import explode_pairs, find_frequent_itemsets
from tests.support import assert_rows, make_df, tuples


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_running_totals_and_lags_do_not_depend_on_block_boundaries(spark, blocks):
    rng = random.Random(blocks)
    keys = rng.choices(["hot", None, "cold"], [8, 2, 1], k=60)
    rows = [(key, time, rng.choice([None, 1, 2])) for time, key in enumerate(keys)]
    seen, expected = defaultdict(list), []
    for key, time, value in reversed(rows):
        expected.append((key, time, value, len(seen[key]) + 1, seen[key][:3]))
        seen[key].insert(0, value)

    result_df = add_running_totals_and_lags(
        make_df(spark, "key string, time int, value int", rows),
        ["key"],
        ["time DESC"],
        totals={"number": F.lit(1)},
        previous={"before": ("value", 3)},
        blocks=blocks,
    )
    assert_rows(result_df, expected)


def test_sequence_gaps_are_not_split_at_block_boundaries(spark):
    numbers = [3, 3, 4, 4095, 4096, 4098, 8190, 20_000, 2**31 - 1]
    df = make_df(
        spark, "key string, number int", [("a", 1), *((None, n) for n in numbers)]
    )
    gaps = [
        (None, low + 1, high - 1)
        for low, high in pairwise([0, *numbers])
        if high - low > 1
    ]
    assert_rows(find_sequence_gaps(df, ["key"], "number"), gaps)


def test_top_per_group_respects_sql_sort_expressions(spark):
    df = make_df(spark, "key int, value int", [(1, 5), (1, None), (1, 9), (None, 2)])
    top_df = top_per_group(df, ["key"], ["value desc nulls first"], 2)
    assert_rows(top_df, [(1, None, 1), (1, 9, 2), (None, 2, 1)])


def test_union_tagged_keeps_duplicates_and_records_source_table(spark):
    tables = {
        "a": make_df(spark, "x int", [(1,), (1,)]),
        "b": make_df(spark, "y int, x int", [(2, 3)]),
    }
    assert_rows(
        union_tagged(tables, "origin"), [("a", 1, None), ("a", 1, None), ("b", 3, 2)]
    )


def test_explode_pairs_keeps_duplicates_and_skips_null_tags(spark):
    tags_df = make_df(
        spark, "tags array<string>", [(["b", "a", "a", None],), (["c"],), (None,)]
    )
    assert_rows(
        explode_pairs(tags_df, "tags", "first", "second"), [("a", "b"), ("a", "b")]
    )


def test_frequent_itemsets_prune_infrequent_tags_from_long_lists(spark):
    tag_lists = [["a", "b", "c"], ["a", "b", "c"], ["a", "c"], []]
    long_list = ["a", "b", *(f"rare{number:03d}" for number in range(200))]
    rows = [("kind", tags, 1, 2) for tags in (*tag_lists, long_list)]
    baskets_df = make_df(
        spark, "kind string, tags array<string>, weight int, needed int", rows
    )
    counts = Counter(
        subset
        for tags in (*tag_lists, long_list[:2])
        for size in (1, 2, 3)
        for subset in combinations(tags, size)
    )
    itemsets_df = find_frequent_itemsets(
        baskets_df, ["kind"], "tags", "weight", "needed", []
    )
    assert_rows(
        itemsets_df, [("kind", list(subset), count) for subset, count in counts.items()]
    )


@pytest.mark.parametrize("period", ["time", "time div 2", "time div 3", "time div 9"])
def test_scd2_version_closes_on_value_change_or_delete(spark, period):
    events = [
        (None, True),
        (5, False),
        (5, False),
        (None, False),
        (7, True),
        (7, True),
        (5, False),
    ]
    rows = [("key", time, *event) for time, event in enumerate(events)]
    changes_df = make_df(
        spark, "key string, time int, value int, deleted boolean", rows
    )
    assert_rows(
        build_scd2_history(
            changes_df, ["key"], "time", ["value"], "deleted", period=period
        ),
        [
            ("key", 1, 5, 1, 3, False),
            ("key", 2, None, 3, 4, False),
            ("key", 3, 5, 6, None, True),
        ],
    )


def test_connected_components_span_long_chains_and_stars(spark):
    chain, star = range(300), range(1000, 1050)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    members = defaultdict(set)
    for node, component in tuples(
        connected_components(make_df(spark, "src long, dst long", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [{-1, -2}, set(star), set(chain)]


def test_bipartite_distances_count_groups_on_shortest_path(spark):
    groups = {"one": "abc", "two": "cd", "three": "bd", "four": "de", "apart": "xy"}
    rows = [(member, group) for group, members in groups.items() for member in members]
    memberships_df = make_df(spark, "member string, group string", rows)
    expected = [("a", 0), ("b", 1), ("c", 1), ("d", 2), ("e", 3)]
    assert_rows(bipartite_distances(memberships_df, "a"), expected)
    assert_rows(bipartite_distances(memberships_df, "nobody"), [])
