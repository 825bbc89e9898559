"""Round-trip tests for the compressed token store."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from tidemark.llm import queries
from tidemark.llm.token_store import read_token_store, write_token_store
from tidemark.llm.tokenizing import vocabulary_path


def write(docs_df, output_dir, **options) -> None:
    tokenizer_path = vocabulary_path(queries.WORD_TOKENIZER)
    write_token_store(docs_df, str(output_dir), tokenizer_path, end_id=1, **options)


def test_edge_case_rows_round_trip_in_id_order(spark, frame, tmp_path):
    rows = corpus.make_edge_case_documents() + [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
    ]
    docs_df = corpus.with_conflicting_columns(frame(corpus.DOCUMENTS_SCHEMA, rows))
    write(docs_df, tmp_path / "a b", file_tokens=1)
    stored = read_token_store(spark, str(tmp_path / "a b")).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    encoded = corpus.encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, [text for _, text in rows], 1
    )
    expected = sorted((str(doc_id), ids) for (doc_id, _), ids in zip(rows, encoded))
    assert (
        sorted((str(row.doc_id), corpus.unpack_ids(row.ids)) for row in stored)
        == expected
    )

    filtered = (
        read_token_store(spark, str(tmp_path / "a b"), [0, 5, 99])
        .orderBy("start")
        .collect()
    )
    assert filtered == [row for row in stored if row.doc_id in (0, 5)]


def test_empty_store_ignores_orphan_files_and_is_not_overwritten(
    spark, frame, tmp_path
):
    write(frame(corpus.DOCUMENTS_SCHEMA, []), tmp_path)
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(b"cut off")
    assert not read_token_store(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write(frame(corpus.DOCUMENTS_SCHEMA, []), tmp_path)


def test_range_partitions_scale_with_text_size_without_changing_documents(
    spark, frame, tmp_path
):
    docs_df = frame(
        corpus.DOCUMENTS_SCHEMA,
        [(n, " ".join(corpus.words(40, n))[:100]) for n in range(400)],
    )
    write(docs_df, tmp_path / "few")
    write(docs_df, tmp_path / "many", range_bytes=1000)
    assert len(list(tmp_path.glob("many/*.tokens"))) >= 40
    few_ranges_df, many_ranges_df = (
        read_token_store(spark, str(tmp_path / name)) for name in ("few", "many")
    )
    assert sorted(few_ranges_df.collect()) == sorted(many_ranges_df.collect())


def test_dictionary_compresses_short_documents_and_is_validated_on_read(
    spark, frame, tmp_path
):
    shared_prefix = " ".join(corpus.words(40, 0))
    docs_df = frame(
        corpus.DOCUMENTS_SCHEMA,
        [(n, f"{shared_prefix} {corpus.words(1, n)[0]}") for n in range(600)],
    )
    write(docs_df, tmp_path)
    raw_bytes = (
        2 * read_token_store(spark, str(tmp_path)).groupBy().sum("n_tokens").first()[0]
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens")) < 0.4 * raw_bytes
    )

    next(tmp_path.glob("*.zdict")).write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="isn't the one its files were written with"):
        read_token_store(spark, str(tmp_path)).collect()


def test_dictionary_training_includes_suffixes_of_long_documents(frame, tmp_path):
    shared_suffix = " ".join(corpus.words(300, 0))
    texts = [
        f"{' '.join(corpus.words(1500, seed))} {shared_suffix}"
        for seed in range(1, 201)
    ]
    write(frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts))), tmp_path)
    dictionary = next(tmp_path.glob("*.zdict")).read_bytes()
    ids = np.array(
        corpus.encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, [shared_suffix], 1
        )[0],
        "<u2",
    )
    in_dictionary = [
        ids[start : start + 8].tobytes() in dictionary for start in range(len(ids) - 8)
    ]
    assert np.mean(in_dictionary) > 0.5


def test_sample_documents_round_trip(spark, given_data):
    documents = sorted(
        read_rows(given_data, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = corpus.encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, [row["text"] for row in documents], 1
    )
    expected = [
        (row["doc_id"], end - len(ids), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, end in zip(documents, encoded, accumulate(map(len, encoded)))
    ]
    assert_rows_equal(queries.stored_token_ids(spark, given_data), expected)
