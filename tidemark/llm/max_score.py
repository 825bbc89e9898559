"""Block-compressed posting lists, and Block-Max MaxScore search over a single shard.

A posting list holds the sorted indices of the documents that contain a term, with the term frequency
in each. It is split into blocks whose headers store the last document and the maximum impact, so a
search can skip a block without decompressing it (Chakrabarti et al., 2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm import arrays

_HEADER_DTYPE = np.dtype([("last", "<i4"), ("largest", "<i4"), ("size", "<i4")])

# Documents are searched one window at a time. Starting small raises the threshold early.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 4

# Cap on posting lists * documents per window, which bounds memory regardless of query length.
_WINDOW_ENTRIES = 1 << 21


class Postings(NamedTuple):
    """Postings as parallel arrays, sorted by list and then by document.

    The term of `lists[i]` occurs `counts[i]` times in `documents[i]`.
    """

    lists: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


def compute_impacts(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return BM25's term frequency saturation in millionths, given `damping` in thousandths."""
    term_freqs = term_freqs.astype(np.int64)
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


def compress(
    postings: Postings, damping: np.ndarray, block_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Return each list's block headers and blocks of varint (document gap, term frequency) pairs."""
    list_ids, docs, term_freqs = postings
    list_offsets = arrays.run_offsets(list_ids)
    num_blocks = -(-np.diff(list_offsets) // block_rows)
    starts = list_offsets[:-1].repeat(num_blocks) + block_rows * arrays.concat_ranges(
        np.zeros_like(num_blocks), num_blocks
    )
    values = np.empty((len(list_ids), 2), np.uint32)
    values[:, 0], values[:, 1] = np.diff(docs, prepend=0), term_freqs
    values[list_offsets[:-1], 0] = docs[list_offsets[:-1]]
    data, widths = _encode_varints(values.ravel())

    headers = np.empty(len(starts), _HEADER_DTYPE)
    headers["last"] = np.maximum.reduceat(docs, starts)
    headers["largest"] = np.maximum.reduceat(
        compute_impacts(term_freqs, damping[docs]), starts
    )
    headers["size"] = np.add.reduceat(widths, 2 * starts, dtype=np.int32)
    header_offsets = arrays.lengths_to_offsets(num_blocks)
    data_offsets = arrays.lengths_to_offsets(headers["size"])[header_offsets]
    return arrays.binary_array(headers, header_offsets), arrays.binary_array(
        data, data_offsets
    )


class Shard:
    """A subset of one shard's posting lists, as encoded by `compress`.

    `decompressed` counts the blocks read so far.
    """

    def __init__(self, headers: pa.Array, blocks: pa.Array, damping: np.ndarray):
        header_bytes, byte_offsets = arrays.flatten_bytes(headers)
        self.headers = header_bytes.view(_HEADER_DTYPE)
        list_offsets = byte_offsets // _HEADER_DTYPE.itemsize
        self.data = arrays.flatten_bytes(blocks)[0]
        self.damping = damping
        self.decompressed = 0
        self.starts = arrays.lengths_to_offsets(self.headers["size"])
        self.owners = np.arange(len(headers)).repeat(np.diff(list_offsets))
        self.ends = self.owners * len(damping) + self.headers["last"]
        self.stops = list_offsets[1:]
        self.bases = np.roll(self.headers["last"], 1)
        self.bases[list_offsets[:-1]] = 0
        self.largest = np.maximum.reduceat(self.headers["largest"], list_offsets[:-1])

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents with a positive score, and their scores.

        Ties go to the earlier document. Lists are sorted by their maximum score contribution. The
        lowest ones, whose combined upper bound can't exceed the current `k`-th score, are
        non-essential and aren't used to generate candidates.
        """
        order = np.argsort(weights * self.largest[list_ids], kind="stable")
        list_ids = list_ids[order]
        weights = weights[order]
        upper_bounds = np.cumsum(weights * self.largest[list_ids])
        top_docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start, window_size = 0, max(_FIRST_WINDOW, k)
        while start < len(self.damping):
            threshold = scores[-1] if len(scores) == k else 0
            first_essential = np.searchsorted(upper_bounds, threshold, "right")
            if first_essential == len(list_ids):
                break
            window_size = min(
                window_size,
                1 + _WINDOW_ENTRIES // len(list_ids),
                len(self.damping) - start,
            )
            hits = self._candidates(
                list_ids[first_essential:],
                weights[first_essential:],
                start,
                start + window_size,
            )
            hits = self._beating(
                threshold, *hits, list_ids[:first_essential], weights[:first_essential]
            )
            top_docs, scores = (
                np.concatenate(pair) for pair in zip((top_docs, scores), hits)
            )
            top_idx = np.argsort(-scores, kind="stable")[:k]
            top_docs, scores = top_docs[top_idx], scores[top_idx]
            start = start + window_size
            window_size = window_size * _WINDOW_GROWTH
        return top_docs, scores

    def _candidates(
        self, list_ids: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's documents that appear in the essential lists, and their partial scores."""
        first_block, last_block = self._blocks_for(
            list_ids, np.array([start, stop - 1])
        ).T
        num_blocks = np.minimum(last_block + 1, self.stops[list_ids]) - first_block
        docs, term_scores, block_sizes = self._read(
            arrays.concat_ranges(first_block, num_blocks)
        )
        term_scores *= weights.repeat(num_blocks).repeat(block_sizes)
        in_window = (docs >= start) & (docs < stop)
        scores = np.zeros(stop - start, np.int64)
        np.add.at(scores, docs[in_window] - start, term_scores[in_window])
        return start + np.flatnonzero(scores), scores[scores > 0]

    def _beating(
        self,
        threshold: int,
        docs: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that score above `threshold` after adding the non-essential lists.

        Each candidate starts with an upper bound: the maximum of every block that may contain it.
        The bounds are replaced with exact scores, starting from the highest-scoring list, but only
        for candidates that can still exceed the threshold.
        """
        blocks = self._blocks_for(list_ids, docs)
        block_maxima = (
            self.headers["largest"].take(blocks, mode="clip") * weights[:, None]
        )
        block_maxima[blocks == self.stops[list_ids, None]] = 0
        scores = scores + block_maxima.sum(axis=0)
        remaining = np.flatnonzero(scores > threshold)
        for list_blocks, upper_bounds, weight in zip(
            blocks[::-1], block_maxima[::-1], weights[::-1]
        ):
            if len(to_score := remaining[upper_bounds[remaining] > 0]):
                block_docs, impacts, _ = self._read(np.unique(list_blocks[to_score]))
                positions = block_docs.searchsorted(docs[to_score])
                term_scores = (
                    weight
                    * impacts[positions]
                    * (block_docs[positions] == docs[to_score])
                )
                scores[to_score] += term_scores - upper_bounds[to_score]
                remaining = remaining[scores[remaining] > threshold]
        return docs[remaining], scores[remaining]

    def _blocks_for(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For each list and document, return the only block that may contain the document.

        A document past the end of a list maps to that list's entry in `stops`.
        """
        return self.ends.searchsorted(list_ids[:, None] * len(self.damping) + docs)

    def _read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decompress `blocks` into documents, impacts and the number of postings in each block."""
        self.decompressed += len(blocks)
        byte_counts = self.headers["size"][blocks]
        data = self.data[arrays.concat_ranges(self.starts[blocks], byte_counts)]
        values, ends = _decode_varints(data)
        block_offsets = ends.searchsorted(arrays.lengths_to_offsets(byte_counts)) // 2
        gap_sums = arrays.lengths_to_offsets(values[::2])
        block_sizes = np.diff(block_offsets)
        docs = gap_sums[1:] + (
            self.bases[blocks] - gap_sums[block_offsets[:-1]]
        ).repeat(block_sizes)
        return docs, compute_impacts(values[1::2], self.damping[docs]), block_sizes


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as big-endian varints, returning the bytes and each value's width in bytes.

    Each byte holds seven bits, with the continuation bit set on all but a value's last byte.
    """
    widths = np.ones(len(values), np.uint8)
    for shift in (7, 14, 21, 28):
        widths += values >> shift > 0
    ends = np.cumsum(widths, dtype=np.int64) - 1
    data = np.empty(ends[-1] + 1, np.uint8)
    data[ends] = values & 127
    for byte_idx in range(1, widths.max()):
        wide_idx = np.flatnonzero(widths > byte_idx)
        data[ends[wide_idx] - byte_idx] = values[wide_idx] >> 7 * byte_idx & 127 | 128
    return data, widths


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning the values and the position of each value's last byte."""
    ends = np.flatnonzero(data < 128)
    continuations = np.flatnonzero(data > 127)
    values = data[ends].astype(np.int64)
    value_idx = continuations - np.arange(len(continuations))
    np.add.at(
        values,
        value_idx,
        (data[continuations] & 127).astype(np.int64)
        << 7 * (ends[value_idx] - continuations),
    )
    return values, ends
