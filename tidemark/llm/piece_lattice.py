"""Shared-prefix Viterbi segmentation of words into the pieces of a SentencePiece model.

Processing words in sorted order is equivalent to a depth-first traversal of their trie: each word
reuses the forward scores of its common prefix with the previous word, so only the suffix is scored.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks and
cannot be meaningfully summed. For BPE, a transition between two pieces is valid only if applying
the merges to their concatenation reproduces them. This leaves exactly one path: the BPE encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers and enum values from the SentencePiece model format.
_PIECES, _TRAINER_SPEC = 1, 2
_PIECE_TYPE, _MODEL_TYPE = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

# Subtracted from a unigram model's lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_STEPS = 300_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size


class PieceLattice:
    """Segments boundary-marked words. Rejects models whose pieces can cross word boundaries."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        fields = list(_fields(model))
        model_type = dict(_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        types = [
            dict(_fields(f)).get(_PIECE_TYPE, _NORMAL)
            for n, f in fields
            if n == _PIECES
        ]
        pieces = self.processor.id_to_piece(list(range(len(types))))
        self.ids = {piece: i for i, piece in enumerate(pieces) if types[i] == _NORMAL}
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or spans_words
            or {_USER_DEFINED, _UNUSED} & set(types)
        ):
            raise ValueError(
                "Only unigram and BPE models of ordinary word pieces are supported"
            )

        self.by_merges = model_type == _BPE
        self.scores = {
            piece: self.processor.get_score(i) for piece, i in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.suffixes = {
            piece[start:] for piece in self.ids for start in range(len(piece))
        }
        self.byte_ids = [i for i in range(len(types)) if self.processor.is_byte(i)]
        self.allowed: dict[tuple[str, str], bool] = {}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return each word's piece ids. Unknown characters fall back to bytes or the unknown id."""
        if len(self.allowed) > _MAX_CACHED_STEPS:
            self.allowed.clear()
        extend = self._extend_by_merges if self.by_merges else self._extend_by_score
        encoded, prev_word = {}, ""
        # For each prefix of the current word: the best path's score and its last piece.
        forward, last_pieces = [0.0], [""]
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del forward[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                score, piece = extend(
                    word, self._earliest_start(word, end), end, forward, last_pieces
                )
                forward.append(score)
                last_pieces.append(piece)
            encoded[word], prev_word = self._trace_back(last_pieces), word
        return [encoded[word] for word in words]

    def _earliest_start(self, word: str, end: int) -> int:
        start = end - 1
        while start and word[start - 1 : end] in self.suffixes:
            start -= 1
        return start

    def _extend_by_score(
        self,
        word: str,
        min_start: int,
        end: int,
        forward: list[float],
        last_pieces: list[str],
    ) -> tuple[float, str]:
        best = -math.inf, ""
        for start in range(min_start, end):
            piece = word[start:end]
            if piece in self.scores or len(piece) == 1:
                score = forward[start] + self.scores.get(piece, self.unknown_score)
                if score > best[0]:
                    best = score, piece
        return best

    def _extend_by_merges(
        self,
        word: str,
        min_start: int,
        end: int,
        forward: list[float],
        last_pieces: list[str],
    ) -> tuple[float, str]:
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if piece in self.scores:
                pair = last_pieces[start], piece
                if pair not in self.allowed:
                    self.allowed[pair] = self._merged("".join(pair)) == list(
                        filter(None, pair)
                    )
                if self.allowed[pair]:
                    return forward[start], piece
        return forward[end - 1], word[end - 1]

    def _merged(self, text: str) -> list[str]:
        """Merge the best-ranked adjacent pair, leftmost on ties, until no BPE merge applies."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.processor.unk_id()]:
                ids.append(self.processor.unk_id())
            end -= len(piece)
        return ids[::-1]
