"""Tests for deduplicating repeated line sequences against a sequential scan of the corpus."""

import random

from cupel.llm.repeated_lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.support import sample_rows
from tests.support import assert_rows, final_plan, make_df


def reference_line_dedup(docs: list[tuple]) -> list[tuple]:
    first_seen, cleaned = {}, []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in indices)
            first_doc_id, first_end = first_seen.setdefault(
                window, (doc_id, indices[2] + 1)
            )
            start = max(indices[0], first_end) if first_doc_id == doc_id else indices[0]
            removed_indices.update(range(start, indices[2] + 1))
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        cleaned.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return cleaned


def test_matches_reference_on_sample_random_and_long_texts(spark):
    rng = random.Random(1)
    lines = ["a", "b", " b\r", "c", "d", "é", "", " "]
    docs = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    docs += [
        (-n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(1, 200)
    ]
    docs.append((5000, "\n".join(f"line {n % 30_000}" for n in range(50_000))))
    cleaned_df = remove_repeated_lines(make_df(spark, "doc_id long, text string", docs))
    assert_rows(cleaned_df.drop("removed_spans"), reference_line_dedup(docs))
    assert "Python" not in final_plan(cleaned_df)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a\nb\nc\nown", 1, 1),
        (1, "a\nb\nc\nd", 2, 2),
        (1, "a\nb\nc\nd", 3, 3),
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd", 4, 4),
        (3, None, 5, 5),
        (4, "", 6, 6),
        (5, "z\nz\nz\nz\nz", 7, 7),
        (6, "a\nb\nc\n", 8, 8),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, spans int, removed_lines int", rows
    )
    assert_rows(
        remove_repeated_lines(docs_df),
        [
            (None, "own", 1, 3, [(0, 3)]),
            (1, "a\nb\nc\nd", 2, 0, []),
            (1, "a\nb\nc\nd", 3, 0, []),
            (2, "x\ny", 4, 8, [(1, 6), (7, 10)]),
            (3, None, 5, 0, []),
            (4, "", 6, 0, []),
            (5, "z\nz\nz", 7, 2, [(3, 5)]),
            (6, "", 8, 3, [(0, 3)]),
        ],
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.removed_lines for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert (
        remove_repeated_lines(make_df(spark, "doc_id long, text string", [])).collect()
        == []
    )
