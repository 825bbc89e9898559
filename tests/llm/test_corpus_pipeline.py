"""Tests for the corpus pipeline stages. The password used here is a dummy value."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from tidemark.llm import queries
from tidemark.sources.scratch import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def make_text(seed: int, n_words: int = 120) -> str:
    return " ".join(corpus.words(n_words, seed))


@pytest.fixture
def documents(frame):
    texts = [(n, make_text(n).upper() if n % 2 else make_text(n)) for n in range(10)]
    rows = [
        (n, text, "loud" if n % 2 else "quiet", "web", len(text)) for n, text in texts
    ]
    edge_cases = [
        (20, None),
        (21, ""),
        (22, "123 456"),
        (23, make_text(0)),
        (24, make_text(2) + " more"),
        (25, make_text(25) + " password=hunter22"),
        (26, make_text(26, 20_000)),
        (None, make_text(27)),
    ]
    return frame(
        COLUMNS, [*rows, rows[3], *((*row, None, None, None) for row in edge_cases)]
    )


def test_each_stage_transforms_rows_and_preserves_schema(spark, documents):
    docs = corpus.with_conflicting_columns(documents)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == corpus.with_conflicting_columns(documents).dtypes
        outputs[name] = docs.orderBy("doc_id").collect()

    known_language_ids = [None, 0, 1, 2, 3, *range(3, 10), 23, 24, 25, 26]
    assert [row.doc_id for row in outputs["language_id"]] == known_language_ids
    assert [row.doc_id for row in outputs["near_dedup"]] == [None, *range(10), 25, 26]
    (redacted,) = set(outputs["secret_scan"]) - set(outputs["near_dedup"])
    assert len(outputs["secret_scan"]) == len(outputs["near_dedup"])
    assert (redacted.text, redacted.n_chars) == (
        make_text(25) + " [REDACTED]",
        len(redacted.text),
    )


def test_redaction_works_without_n_chars_column(spark, frame):
    docs = frame(corpus.DOCUMENTS_SCHEMA, [(1, "password=hunter22"), (2, None)])
    assert_rows_equal(
        corpus_pipeline.redact_secrets(spark, docs, ""), [(1, "[REDACTED]"), (2, None)]
    )


def test_packed_token_ids_match_cleaned_texts(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    token_ids = {}
    results = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/output")
    expected_dropped = [(n, "language_id") for n in (20, 21, 22)] + [
        (n, "near_dedup") for n in (3, 23, 24)
    ]
    assert_rows_equal(results["dropped"], expected_dropped)
    for chunk in results["packing"].orderBy("start").collect():
        token_ids.setdefault(chunk.doc_id, []).extend(corpus.unpack_ids(chunk.ids))
    assert set(token_ids) == {None, *range(10), 25, 26}
    texts = [make_text(25) + " [REDACTED]", make_text(26, 20_000)]
    assert [token_ids[25], token_ids[26]] == corpus.encode_with_reference_tokenizer(
        queries.BYTE_TOKENIZER, texts, 0
    )


def test_failed_run_resumes_from_incomplete_stage(
    spark, documents, tmp_path, monkeypatch
):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    calls = []

    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: calls.append(condition) or docs.filter(
            condition
        )

    def run_with_filter(second_condition: str) -> dict:
        stages = [
            ("first", make_filter_stage("doc_id > 20")),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_pipeline(spark, input_dir, output_dir)

    failing_condition = "if(doc_id < 26, true, raise_error('stopped by the test'))"
    with pytest.raises(Exception, match="stopped by the test"):
        run_with_filter(failing_condition)
    for _ in range(2):
        results = run_with_filter("doc_id < 23")
        assert sorted(row.doc_id for row in results["second"].collect()) == [21, 22]
    assert calls == ["doc_id > 20", failing_condition, "doc_id < 23"]

    documents.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(ValueError, match="results of other files"):
        run_with_filter("doc_id < 23")


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    frame(COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
