"""SentencePiece encoding (shared-prefix Viterbi) and decoding. Neither requires a shuffle."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tidemark.functions.columns import ColumnOrName, as_column
from tidemark.llm import arrays
from tidemark.llm.frames import apply_text_udf
from tidemark.llm.piece_lattice import WORD_BOUNDARY_MARKER, PieceLattice
from tidemark.llm.tokenizing import WordCache, cache_per_worker

_DECODE_BATCH_IDS = 1 << 20


def encode_pieces(spark: SparkSession, text: ColumnOrName, model_path: str) -> Column:
    """Encode text as an array of piece ids, without BOS or EOS tokens.

    Text is normalised with the model's rules and split at word boundary markers. Distinct words
    missing from the worker's cache are encoded in one batch by `PieceLattice`. Null or empty text
    gives an empty array, long text is never truncated, and identical texts get identical ids. The
    result is a column expression, so rows and other columns are unaffected.
    """
    get_encoder = cache_per_worker(spark, model_path, _SentencePieceEncoder)
    return apply_text_udf(text, lambda texts: get_encoder().encode(texts), "array<int>")


def decode_pieces(spark: SparkSession, ids: ColumnOrName, model_path: str) -> Column:
    """Decode an array of piece ids to text. A null or empty array gives an empty string.

    Control ids are skipped. Null or out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 bytes as U+FFFD.
    """
    get_decoder = cache_per_worker(spark, model_path, _SentencePieceDecoder)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = arrays.lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for row_slice in arrays.iter_slices(offsets, _DECODE_BATCH_IDS):
                yield get_decoder().decode(id_lists[row_slice])

    return arrow_udf(decode, "string")(as_column(ids).cast("array<int>"))


def encode_and_verify(
    spark: SparkSession, text: ColumnOrName, model_path: str
) -> Column:
    """Return a struct of a text's `ids` and `round_trips`, true if they decode to the same text.

    Equivalent to `encode_pieces` then `decode_pieces`, but uses one Python worker instead of two.
    """
    get_codec = cache_per_worker(
        spark,
        model_path,
        lambda model: (_SentencePieceEncoder(model), _SentencePieceDecoder(model)),
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        round_trips = pc.equal(decoder.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    return apply_text_udf(text, encode, "ids array<int>, round_trips boolean")


class _SentencePieceEncoder:
    def __init__(self, model: bytes):
        self.lattice = PieceLattice(model)
        self.cache = WordCache(self.lattice.encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalize = self.lattice.processor.normalize
        normalized = [
            text and normalize(text)
            for text in arrays.to_python_list(texts.cast(pa.binary()))
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalized, pa.large_binary()))
        ids, id_offsets = self.cache.encode(data, offsets, _word_start_mask(data))
        return arrays.list_array(ids.view(np.int32), id_offsets)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: boundary markers not directly preceded by another marker."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_marker = np.zeros(len(data), bool)
    is_marker[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_marker[3:] &= ~is_marker[:-3]
    return is_marker


class _SentencePieceDecoder:
    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.surfaces = pa.array(
            map(self._surface, range(len(self.processor))), pa.large_binary()
        )
        self.added_prefix = (
            " "
            if self.processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else ""
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        data, piece_offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.to_python_list(arrays.binary_array(data, offsets))
        decoded = [
            text.decode(errors="replace").removeprefix(self.added_prefix)
            for text in texts
        ]
        return pa.array(decoded, pa.string())

    def _surface(self, piece_id: int) -> bytes:
        piece = self.processor.id_to_piece(piece_id)
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return self.processor.decode([piece_id]).encode()
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
