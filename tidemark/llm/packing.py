"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, monotonically_increasing_id, rpad

from tidemark.llm import arrays
from tidemark.llm.differencing import assign_bins
from tidemark.llm.frames import select_id_and_text
from tidemark.llm.tokenizing import TextEncoder, cache_per_worker

_SEQUENCES_SCHEMA = """
    n_tokens long,
    ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 1024,
    pad_id: int | None = None,
    pool_pieces: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`. `ids` holds token
    ids as little-endian unsigned 32-bit integers, padded to `capacity` with `pad_id` if given. Each
    entry in `pieces` has its `doc_id`, its `start` in that document, its `length`, the document's
    `doc_tokens` and its `offset` in the sequence. Every token of a document, including `end_id`,
    belongs to exactly one piece.

    A document that fits in one sequence is never split. A longer one fills whole sequences, and its
    tail is split into pieces of a half, a quarter and an eighth of `capacity`, where long enough,
    plus a remainder. Without small pieces to balance the bins, differencing leaves several times
    more padding.

    Each task packs its own documents in pools of `pool_pieces` or somewhat more, so there is no
    shuffle. Sequences therefore depend on the input partitioning, and their ids are unique but not
    consecutive. Pieces of equal length are processed in input order.

    A null or empty text is encoded as the single token `end_id`. Rows with a null or duplicate id
    are packed normally, and extra columns are ignored. Empty input returns no sequences.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer_path, TextEncoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_into_pieces(
                batch["doc_id"], *get_encoder().encode(batch["text"], end_id), capacity
            )
            for batch in arrays.iter_text_slices(batches)
        )
        for pool in _iter_pools(pieces, pool_pieces):
            yield _pack_pool(pool, capacity)

    sequences = select_id_and_text(docs, id_col, text_col).mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )
    if pad_id is not None:
        padding = lit(pad_id.to_bytes(4, "little"))
        sequences = sequences.withColumn("ids", rpad("ids", 4 * capacity, padding))
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_sequences` output into one row per piece, with its `ids` and their checksum."""
    piece_ids_sql = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    pieces_with_ids = expr(
        f"transform(pieces, piece -> struct(piece, {piece_ids_sql} as ids))"
    )
    pieces = sequences.select("sequence_id", inline(pieces_with_ids))
    return pieces.selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) as ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // capacity)
    chunk_starts = offsets[:-1].repeat(chunk_counts) + capacity * arrays.concat_ranges(
        0 * chunk_counts, chunk_counts
    )
    tail_lengths = np.where(doc_lengths > capacity, doc_lengths % capacity, 0)
    tail_splits = [
        offsets[1:] - tail_lengths % max(capacity // divisor, 1)
        for divisor in (2, 4, 8)
    ]
    boundaries = np.unique(np.concatenate([offsets, chunk_starts, *tail_splits]))
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": boundaries[:-1] - offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[doc_idx],
            "ids": arrays.binary_array(token_ids.astype("<u4", copy=False), boundaries),
        }
    )


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield pools of `pool_size` pieces. The last includes the remainder, as small pools pack poorly."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * pool_size:
            yield buffer[:pool_size]
            buffer = buffer[pool_size:]
    if buffer is not None:
        yield buffer


def _pack_pool(pool: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    lengths = pool["length"].to_numpy()
    # Each full-length piece gets its own bin.
    bin_ids = np.arange(len(pool)) + len(pool)
    if (is_short := lengths < capacity).any():
        bin_ids[is_short] = assign_bins(lengths[is_short], capacity)
    order = np.argsort(bin_ids, kind="stable")
    pool = pool.take(order)
    bin_offsets = arrays.run_offsets(bin_ids[order])

    token_offsets = arrays.lengths_to_offsets(lengths[order])
    offsets_in_bin = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
    )
    pieces = pool.drop_columns("ids").append_column("offset", pa.array(offsets_in_bin))
    return pa.record_batch(
        {
            "n_tokens": np.diff(token_offsets[bin_offsets]),
            "ids": pc.binary_join(arrays.list_array(pool["ids"], bin_offsets), b""),
            "pieces": arrays.list_array(pieces.to_struct_array(), bin_offsets),
        }
    )
