"""Tests for source mixing: target allocation, pivotal sampling and tree reduction."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.llm.mixing import (
    SamplingUnit,
    mix_sources,
    run_pivotal_sampling,
    assign_cyclic_weights,
    word_count,
)
from tests.support import assert_rows, make_df, tuples


def test_pivotal_sampling_preserves_total_mass_and_inclusion_probabilities():
    rng = random.Random(0)
    volumes = [50, 20, 7, 7, 1]
    probabilities = [0.3, 0.9, 0.5, 0.1, 0.6]
    inclusions = Counter()
    for _ in range(5000):
        selected, residual = run_pivotal_sampling(
            SamplingUnit(None, 0, n, volume, volume, probability * volume, rng.random())
            for n, (volume, probability) in enumerate(zip(volumes, probabilities))
        )
        assert sum(u.volume for u in selected) + residual.mass == pytest.approx(37.8)
        inclusions.update(
            {
                **{u.id: 1 for u in selected},
                residual.id: residual.mass / residual.volume,
            }
        )
    assert [inclusions[n] / 5000 for n in range(5)] == pytest.approx(
        probabilities, abs=0.025
    )


def test_counts_words_and_assigns_weights_in_source_order(spark):
    rows = [
        ("b", " a\tb\n"),
        ("B", None),
        (None, ""),
        ("é", "a\xa0b"),
        ("b", "x " * 500_000),
    ]
    docs_df = make_df(spark, "source string, text string", rows)
    assert [row[0] for row in docs_df.select(word_count()).collect()] == [
        2,
        0,
        0,
        1,
        500_000,
    ]
    assert_rows(
        assign_cyclic_weights(docs_df, [3, 1, 2]),
        [("B", 3), ("b", 1), ("é", 2), (None, 3)],
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = [(n, "large", 1 + n % 19, "clash") for n in range(190)]
    rows += [(200 + n, None, 10, "clash") for n in range(48)] + [
        (None, None, 10, "clash")
    ] * 2
    rows += [
        (300, "small", 100, None),
        (301, "wordless", None, None),
        (302, "unlisted", 500, None),
    ]
    docs_df = make_df(spark, "doc_id long, source string, size long, unit string", rows)
    weight_rows = [
        ("large", 1),
        (None, 1),
        ("small", 5),
        ("wordless", 1),
        ("absent", 9),
    ]
    weights_df = make_df(spark, "source string, weight int", weight_rows)
    mixed, mixed_repartitioned = (
        tuples(mix_sources(df, weights_df, F.col("size"), total_share=1.5, fan_in=16))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert mixed == mixed_repartitioned and len(mixed) == len(rows)

    # Of the 4,500-word budget, "small" is capped at 200, then null at 1,000; "large" gets the rest.
    expected_targets = {
        "large": 3300,
        None: 1000,
        "small": 200,
        "wordless": 0,
        "unlisted": 0,
    }
    totals = Counter()
    for _, source, size, _, _, target, copies in mixed:
        assert target == pytest.approx(expected_targets[source])
        assert copies in ((1, 2) if target else (0,))
        totals[source] += size * copies
    assert all(
        abs(totals[source] - target) <= 19 / 2
        for source, target in expected_targets.items()
    )
