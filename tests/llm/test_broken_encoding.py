"""Tests for string columns containing invalid UTF-8. The inputs are intentionally malformed."""

from cupel.llm.bpe import encode_texts
from cupel.llm.language import fit_language_model, identify_languages
from cupel.llm.main_text import extract_main_text
from cupel.llm.vocabulary import load_vocabulary
from tests.support import assert_rows, make_df

ROWS = [
    (1, b"the caf\xe9 on the corner", "en"),
    (2, b"die Stra\xdfe und der Platz", "de"),
]
REPAIRED_ROWS = [(doc_id, raw.decode(errors="replace")) for doc_id, raw, _ in ROWS]


def damaged(spark):
    raw_df = make_df(spark, "doc_id long, raw binary, lang string", ROWS)
    return raw_df.selectExpr("doc_id", "string(raw) AS text", "lang")


def test_text_extraction_replaces_invalid_utf8(spark):
    assert_rows(
        extract_main_text(damaged(spark), html_column="text").drop("lang"),
        REPAIRED_ROWS,
    )


def test_tokens_decode_to_replacement_characters(spark):
    encoded_df = encode_texts(damaged(spark), load_vocabulary(), round_trip=True)
    assert_rows(encoded_df.selectExpr("doc_id", "string(decoded)"), REPAIRED_ROWS)


def test_language_model_fits_and_predicts_on_invalid_utf8(spark):
    predictions_df = identify_languages(
        damaged(spark), fit_language_model(damaged(spark))
    )
    assert_rows(predictions_df["doc_id", "lang_pred"], [(1, "en"), (2, "de")])
