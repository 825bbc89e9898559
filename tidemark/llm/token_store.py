"""A token store that compresses each document independently using a shared dictionary.

    <store>/<sha256>.zdict    Zstandard dictionary, trained on serialized token ID arrays
    <store>/<random>.tokens   header, one frame per document in ID order, index, footer
    <store>/manifest/         Parquet: each file's document ID range, counts and token offset

The header holds the dictionary hash and the token ID width. The index records each document's ID,
frame offset, frame size and token count, allowing random access to individual documents. Only files
listed in the manifest are read, so orphan files left by retried tasks are harmless.
"""

from __future__ import annotations

import hashlib
import math
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tidemark.llm import arrays, blobs
from tidemark.llm.frames import bounded_sample, select_id_and_text
from tidemark.llm.tokenizing import TextEncoder, cache_per_worker
from tidemark.session import get_task_count
from tidemark.sources import files
from tidemark.sources.scratch import materialize

_MAGIC = b"TIDETOK1"
# Magic bytes, dictionary SHA-256, bytes per token ID.
_HEADER_FORMAT = "<8s32sB"
# Index offset, document count.
_FOOTER_FORMAT = "<QQ"
_INDEX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, n_documents long, n_tokens long"
)
_SERIALIZED_SCHEMA = "doc_id long, ids binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_READ_BATCH_TOKENS = 1 << 20


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    sample_documents: int = 1024,
    sample_tokens: int = 2048,
    dictionary_bytes: int = 64 << 10,
    range_bytes: int = 128 << 20,
    file_tokens: int = 1 << 26,
    level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize full texts, append `end_id` to each, and write a new store sorted by document ID.

    The dictionary is trained on at most `sample_documents` documents, each contributing up to
    `sample_tokens` tokens from an arbitrary position. It is left empty if there is too little
    training data. Documents are sorted in a single range-partitioning shuffle, with at least one
    partition per `range_bytes` of text. Each task then streams its partition into files of about
    `file_tokens` tokens.

    Null or empty text is encoded as just `end_id`. Null document IDs sort first. Rows with duplicate
    IDs are all kept, ordered by text hash. Other columns are ignored, and empty input produces an
    empty store.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"There is a token store in {folder} already")
    folder, texts_df = files.get_qualified_uri(spark, folder), select_id_and_text(
        docs_df, id_col, text_col
    )
    blobs.require_arrow_filesystem(folder)
    files.create_directory(spark, folder)
    get_encoder = cache_per_worker(spark, tokenizer_path, TextEncoder)
    max_token_id = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id)
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            serialized = arrays.binary_array(ids.astype(f"<u{id_bytes}"), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": serialized})

    def extract_training_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokenize_batches(batches):
            serialized = arrays.to_python_list(batch["ids"])
            slices = [
                _sample_training_slice(ids, id_bytes * sample_tokens)
                for ids in serialized
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(slices, pa.binary())}
            )

    num_docs, total_bytes = (
        texts_df.agg(count("*"), F.sum(octet_length("text"))).fillna(0).first()
    )
    # Downsample and tokenize within each input partition so that only the slices are collected.
    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(num_docs, 1)))
    slices_df = texts_df.filter(hash_bucket < 1.1 * sample_documents + 100).mapInArrow(
        extract_training_slices, _SERIALIZED_SCHEMA
    )
    samples = bounded_sample(slices_df, sample_documents, sample_documents).toArrow()[
        "ids"
    ]
    dictionary = _train_dictionary(samples.to_pylist(), dictionary_bytes)
    with blobs.create(
        f"{folder}/{hashlib.sha256(dictionary).hexdigest()}.zdict"
    ) as file:
        file.write(dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_batches = tokenize_batches(batches)
        for first_batch in remaining_batches:
            pending_batches = chain([first_batch], remaining_batches)
            yield _write_file(
                folder, pending_batches, dictionary, id_bytes, file_tokens, level
            )

    # Salt the range key with the input partition ID so even identical rows can span partitions.
    salted_df = texts_df.select(
        "*", xxhash64("text").alias("tie"), spark_partition_id().alias("part")
    )
    num_partitions = max(get_task_count(spark), math.ceil(total_bytes / range_bytes))
    partitioned_df = salted_df.repartitionByRange(
        num_partitions, "doc_id", "tie", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    written_files_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    manifest_df = materialize(
        written_files_df.withColumn("place", monotonically_increasing_id()), "files"
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("place")) - col("n_tokens")
    manifest_df.withColumn("start", token_offset).drop("place").write.parquet(
        f"{folder}/manifest"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store as rows of `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_ids` is given, only the files and
    frames for those documents are read. A corrupt frame or modified dictionary raises an error.
    """
    folder = files.get_qualified_uri(spark, folder)
    blobs.require_arrow_filesystem(folder)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            first_id = entry["first_id"]
            last_id = entry["last_id"]
            if (
                requested_ids is None
                or ((first_id <= requested_ids) & (requested_ids <= last_id)).any()
            ):
                yield from _read_file(
                    folder, entry["file"], entry["start"], requested_ids
                )

    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    return manifest_df.repartition(get_task_count(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _sample_training_slice(ids: bytes, size: int) -> bytes:
    """Return a `size`-byte slice containing a hash-selected position, or all of `ids` if shorter."""
    position = xxhash.xxh3_64_intdigest(ids) % len(ids)
    end = min((position // size + 1) * size, len(ids))
    return ids[max(end - size, 0) : end]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_file(
    folder: str,
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    id_bytes: int,
    file_tokens: int,
    level: int,
) -> pa.RecordBatch:
    """Write batches to a new file until it reaches `file_tokens`, and return its manifest row."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True, write_dict_id=False
    )
    file_name = f"{uuid.uuid4().hex}.tokens"
    index_chunks = []
    num_tokens = 0
    with blobs.create(f"{folder}/{file_name}") as file:
        file.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, hashlib.sha256(dictionary).digest(), id_bytes
            )
        )
        for batch in batches:
            serialized = arrays.to_python_list(batch["ids"])
            frames = list(map(compressor.compress, serialized))
            index_chunks.append(entries := np.zeros(len(batch), _INDEX_DTYPE))
            entries["doc_id"], entries["has_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            entries["size"] = [len(frame) for frame in frames]
            entries["offset"] = (
                file.tell() + arrays.lengths_to_offsets(entries["size"])[:-1]
            )
            entries["n_tokens"] = [len(ids) // id_bytes for ids in serialized]
            file.write(b"".join(frames))
            if (
                num_tokens := num_tokens + int(entries["n_tokens"].sum())
            ) >= file_tokens:
                break
        index = np.concatenate(index_chunks)
        file.write(
            index.tobytes() + struct.pack(_FOOTER_FORMAT, file.tell(), len(index))
        )
    return pa.record_batch(
        {
            "file": [file_name],
            "first_id": [index["doc_id"].min()],
            "last_id": [index["doc_id"].max()],
            "n_documents": [len(index)],
            "n_tokens": [num_tokens],
        }
    )


def _load_decompressor(folder: str, digest: bytes) -> zstandard.ZstdDecompressor:
    with blobs.open_random_access(f"{folder}/{digest.hex()}.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(
            f"The dictionary in {folder} isn't the one its files were written with"
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_file(
    folder: str, file_name: str, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    with blobs.open_random_access(f"{folder}/{file_name}") as file:
        magic, digest, id_bytes = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError(f"{folder}/{file_name} is no token file")
        decompressor = _load_decompressor(folder, digest)
        file.seek(file.size() - struct.calcsize(_FOOTER_FORMAT))
        index_offset, num_docs = struct.unpack(_FOOTER_FORMAT, file.read())
        index = np.frombuffer(
            file.read_at(num_docs * _INDEX_DTYPE.itemsize, index_offset), _INDEX_DTYPE
        )
        doc_offsets = arrays.lengths_to_offsets(index["n_tokens"])
        if requested_ids is None:
            row_slices = arrays.iter_slices(doc_offsets, _READ_BATCH_TOKENS)
        else:
            matched_rows = np.flatnonzero(
                np.isin(index["doc_id"], requested_ids) & index["has_id"]
            )
            row_slices = (slice(row, row + 1) for row in matched_rows)

        for row_slice in row_slices:
            entries = index[row_slice]
            bounds = arrays.lengths_to_offsets(entries["size"]).tolist()
            frames = file.read_at(bounds[-1], int(entries["offset"][0]))
            serialized = [
                decompressor.decompress(frames[start:end])
                for start, end in zip(bounds, bounds[1:])
            ]
            offsets = arrays.lengths_to_offsets(
                [len(ids) // id_bytes for ids in serialized]
            )
            ids = np.frombuffer(b"".join(serialized), f"<u{id_bytes}").astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": token_offset + doc_offsets[row_slice],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.binary_array(ids, offsets),
                }
            )
