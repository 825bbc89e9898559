"""Tests for per-word and SentencePiece encoding, compared with the reference libraries."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.building import read_rows
from tests.llm import corpus
from tidemark.llm import queries, tokenizing
from tidemark.llm.piece_lattice import PieceLattice
from tidemark.llm.sentence_pieces import decode_pieces, encode_pieces
from tidemark.llm.tokenizing import TextEncoder, WordCache, vocabulary_path

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("asStlre'.,\n\r\t  1é́  \x1cΣ中", max_size=12), max_size=20
)


def content(name: str) -> bytes:
    return Path(vocabulary_path(name)).read_bytes()


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(content(name))
    assert encoder.word_wise
    assert encode_texts(
        encoder, corpus.EDGE_CASE_TEXTS
    ) == corpus.encode_with_reference_tokenizer(name, corpus.EDGE_CASE_TEXTS, 7)

    @settings(max_examples=300, deadline=None, database=None)
    @given(EDGE_CASE_TEXT_LISTS)
    def check_matches_reference(texts):
        encodings = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_texts(encoder, texts) == [
            [*encoding.ids, 7] for encoding in encodings
        ]

    check_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(content(queries.BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config).encode())
    text = "Well,then.\nGo on"
    assert not encoder.word_wise
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(encoder, [text]) == [[*expected, 7]]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    cache = WordCache(lambda words: [[ord(word)] for word in words])
    data = np.frombuffer(b"abcdefghijklmnopabc", np.uint8)
    for _ in range(2):
        ids, _ = cache.encode(data, np.array([0, len(data)]), np.ones(len(data), bool))
        assert ids.tolist() == data.tolist() and len(cache.words) <= 8


# Appending a second TrainerSpec message that sets only the model type overrides that field.
@pytest.mark.parametrize(
    "model_type", [b"", b"\x12\x02\x18\x01"], ids=["bpe", "unigram"]
)
def test_lattice_matches_sentencepiece(model_type):
    # Replace the lowest score, -1e9, which would cause precision loss in SentencePiece's float32 sums.
    model = content(queries.SENTENCEPIECE_MODEL).replace(
        *(np.float32(n).tobytes() for n in (-1e9, -4e4))
    )
    lattice = PieceLattice(model + model_type)
    assert lattice.by_merges == (not model_type)
    words = [
        *corpus.words(3000, 1),
        "nationalisation",
        "national",
        "x🙂\U0002070e",
        "aaaaa",
    ]
    assert lattice.encode_words(
        [f"▁{word}" for word in words]
    ) == lattice.processor.encode(words)


def test_shared_prefix_is_scored_once(monkeypatch):
    lattice = PieceLattice(content(queries.SENTENCEPIECE_MODEL))
    end_positions = []
    original_earliest_start = lattice._earliest_start
    monkeypatch.setattr(
        lattice,
        "_earliest_start",
        lambda w, e: end_positions.append(e) or original_earliest_start(w, e),
    )
    lattice.encode_words(["▁walks", "▁walk", "▁walked"])
    assert len(end_positions) == len("▁walk") + len("ed") + len("s")


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceLattice(content(queries.SENTENCEPIECE_MODEL) + b"\x12\x02\x18\x04")


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, frame):
    model_path = vocabulary_path(queries.SENTENCEPIECE_MODEL)
    docs_df = corpus.with_conflicting_columns(
        frame(corpus.DOCUMENTS_SCHEMA, corpus.make_edge_case_documents())
    )
    encoded_df = docs_df.withColumn("ids", encode_pieces(spark, "text", model_path))
    rows = encoded_df.withColumn(
        "back", decode_pieces(spark, "ids", model_path)
    ).collect()
    processor = SentencePieceProcessor(model_file=model_path)
    assert len(rows) == len(corpus.make_edge_case_documents())
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.back, row.key) == (processor.encode(text), text, "mine")
    assert (
        not docs_df.limit(0).select(encode_pieces(spark, "text", model_path)).collect()
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, frame):
    ids_df = frame(
        "ids array<int>", [(None,), ([],), ([1, 261, 2],), ([261, None, -4],), ([258],)]
    )
    decoded_df = ids_df.select(
        decode_pieces(spark, "ids", vocabulary_path(queries.SENTENCEPIECE_MODEL))
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "t", "t ⁇  ⁇ ", "�"]


def test_sample_documents_round_trip(spark, given_data):
    processor = SentencePieceProcessor(
        model_file=vocabulary_path(queries.SENTENCEPIECE_MODEL)
    )
    documents = read_rows(given_data, "documents")
    expected = {row["doc_id"]: processor.encode(row["text"]) for row in documents}
    actual = queries.sentence_piece_round_trip(spark, given_data).toArrow().to_pydict()
    assert dict(zip(actual["doc_id"], actual["ids"])) == expected and all(
        actual["round_trips"]
    )
