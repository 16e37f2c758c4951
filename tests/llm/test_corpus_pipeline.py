"""End-to-end tests of the five pipeline stages on sample data, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from cupel.sources.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, sample_rows
from tests.support import make_df


def test_each_stage_processes_previous_stage_output(spark):
    rows = [tuple(row.values()) for row in sample_rows("documents", "sf0.001")]
    _, text, lang, source, _ = max(rows, key=lambda row: row[1].count("\n"))
    one_line = " ".join(reversed(text.split()))
    edge_cases = {
        1001: None,
        1002: "",
        1003: "12 34",
        1004: text,
        1005: one_line,
        1006: f"{one_line} and more",
        None: " ".join(text.split()[::2]),
    }
    rows += [
        (doc_id, doc_text, lang, None, None) for doc_id, doc_text in edge_cases.items()
    ]
    docs_df = make_df(
        spark, f"{DOCUMENT_SCHEMA}, row int, size string, score string", rows
    )
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }

    assert id_counts["language_id"].keys() & edge_cases.keys() == {
        1004,
        1005,
        1006,
        None,
    }
    assert all(
        row[0] in id_counts["language_id"] for row in rows if len(row[1] or "") > 200
    )
    assert id_counts["line_dedup"].keys() & edge_cases.keys() == {1005, 1006, None}
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert id_counts["near_dedup"].keys() & edge_cases.keys() == {1005, None}
    assert id_counts["source_mixing"].keys() <= id_counts["near_dedup"].keys()
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    n_words = {
        name: sum(len(r.text.split()) for r in outputs[name])
        for name in list(outputs)[2:4]
    }
    assert 1.4 < n_words["source_mixing"] / n_words["near_dedup"] < 1.6
    assert id_counts["bpe_tokens"] == id_counts["source_mixing"]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in outputs["bpe_tokens"])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
