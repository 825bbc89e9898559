"""Small test corpora and reference implementations of several operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.tokenizing import vocabulary_path

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t",
    "a",
    " leading and trailing  ",
    "it's we'll 'tis ''s ,'s DON'T",
    "one.\nTwo.\n\nThree. \nFour\r\nfive\x0b\x0c\x1f six\x00seven",
    "é a  b  c  　 d \u0085e ΟΔΟΣ İx ǅ ﬁ",
    "数据 данные, 🙂🙂 \U0002070e 12345 x2y",
    "<|endoftext|> <s> <0x41>",
    " " * 40 + "x" * 300 + "\n",
    "a very long text goes on and on, " * 4000,
]

# All names that the operators use for temporary or output columns.
CONFLICTING_COLUMNS = "key group node root weight draw payload flagged row id place masked tie part".split()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' as `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a reused ID with new text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "a"),
        (5, "something else"),
        (None, "no id"),
    ]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrd", k=rng.randint(2, 9))) for _ in range(count)
    ]


def encode_with_reference_tokenizer(
    name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
