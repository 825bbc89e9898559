"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.building import read_rows
from tests.llm import corpus
from tidemark.llm import queries, secret_scan
from tidemark.llm.randomness import ALPHABETS, run_randomness_tests
from tidemark.llm.secret_scan import fit_thresholds, redacted, find_secret_spans


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) > 5
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(frame, texts: list) -> list[list[tuple]]:
    docs_df = corpus.with_conflicting_columns(
        frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )
    rows = docs_df.select(
        "doc_id", find_secret_spans("text", fit_thresholds(docs_df))
    ).collect()
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def scores(*tokens: str):
    data = np.frombuffer("".join(tokens).encode(), np.uint8)
    return run_randomness_tests(data, np.cumsum([0, *map(len, tokens)]))


@pytest.mark.parametrize(
    "encoding", ["decimal", "hex", "base32", "base62", "base64url"]
)
def test_random_token_scores_are_standard_normal(encoding):
    rng = random.Random(1)
    tokens = ["".join(rng.choices(ALPHABETS[encoding], k=400)) for _ in range(600)]
    inferred_encodings, z_scores = scores(*tokens)
    assert set(inferred_encodings) == {list(ALPHABETS).index(encoding)}
    assert (
        np.abs(z_scores.mean(axis=0)).max() < 0.15
        and np.abs(z_scores.std(axis=0) - 1).max() < 0.12
    )


def test_each_randomness_test_detects_its_target_pattern():
    _, (repeated, alternating, ascending) = scores(
        "7" * 30, "0516273849" * 3, "0123456789" * 9
    )
    assert repeated[0] > 4 and alternating[1] > 4 and ascending[2] > 4


def plain_scores(token: str) -> tuple[int, list[float]]:
    """Return a token's encoding index and reference z-scores for the randomness tests."""
    encoding, alphabet = next(
        a for a in enumerate(ALPHABETS.values()) if set(token) <= set(a[1])
    )
    alphabet_size = len(alphabet)
    num_pairs = len(token) - 1
    expected_count = len(token) / alphabet_size
    chi_squared = sum(
        (token.count(symbol) - expected_count) ** 2 / expected_count
        for symbol in alphabet
    )
    cube_root_var = 2 / (9 * (alphabet_size - 1))
    uniformity = (
        (chi_squared / (alphabet_size - 1)) ** (1 / 3) - (1 - cube_root_var)
    ) / math.sqrt(cube_root_var)

    def get_char_class(symbol: str) -> tuple:
        return (
            symbol.isdigit(),
            symbol.islower(),
            symbol.isupper(),
            alphabet_size == 10 and symbol > "4",
        )

    class_probs = [
        count / alphabet_size
        for count in Counter(map(get_char_class, alphabet)).values()
    ]
    p_transition = 1 - sum(p**2 for p in class_probs)
    p_two_transitions = sum(p * (1 - p) ** 2 for p in class_probs)
    variance = num_pairs * p_transition * (1 - p_transition) + 2 * (num_pairs - 1) * (
        p_two_transitions - p_transition**2
    )
    transitions = sum(
        get_char_class(prev) != get_char_class(curr) for prev, curr in pairwise(token)
    )
    ranks = [
        (alphabet.index(s) - np.mean(range(alphabet_size)))
        / np.std(range(alphabet_size))
        for s in token
    ]
    correlation = sum(prev * curr for prev, curr in pairwise(ranks)) / math.sqrt(
        num_pairs
    )
    return encoding, [
        uniformity,
        (transitions - num_pairs * p_transition) / math.sqrt(variance),
        correlation,
    ]


def test_randomness_scores_match_reference_implementation():
    rng = random.Random(3)
    tokens = [
        "".join(rng.choices(a, k=k)) for a in ALPHABETS.values() for k in (20, 33, 300)
    ]
    tokens += ["AbstractSingletonProxyFactoryBean", "usr/local/share-x", "7" * 30]
    expected_encodings, expected_scores = zip(*map(plain_scores, tokens))
    inferred_encodings, z_scores = scores(*tokens)
    assert tuple(inferred_encodings) == expected_encodings
    np.testing.assert_allclose(z_scores, expected_scores, atol=1e-9)


def test_thresholds_match_benjamini_hochberg_procedure(frame, monkeypatch):
    rng = random.Random(9)
    words = corpus.words(2000, 9)
    tokens = ["".join(rng.choices(ALPHABETS["base36"], k=21)) + "z" for _ in range(60)]
    tokens += ["".join(rng.choices(words, k=11))[:21] + "z" for _ in range(400)]
    p_values = np.broadcast_to(np.geomspace(1e-5, 0.1, 85), (len(ALPHABETS), 8, 85))
    monkeypatch.setattr(secret_scan, "_decoy_chances", lambda pairs: p_values)
    monkeypatch.setattr(secret_scan, "_foreign_chances", lambda: 0)

    score_bins = {
        token: int(4 * sum(s**2 for s in plain_scores(token)[1])) for token in tokens
    }
    ranked = sorted(
        (p_values[0, 0, s] if s < 85 else 1, token) for token, s in score_bins.items()
    )
    cutoff = max(
        n
        for n, (p_value, _) in enumerate(ranked, 1)
        if p_value <= 0.01 * n / len(ranked)
    )
    flagged = {
        token for token, spans in zip(tokens, scan_texts(frame, tokens)) if spans
    }
    assert 50 < cutoff < 70 and flagged == {token for _, token in ranked[:cutoff]}


def test_detects_known_patterns_in_edge_case_texts(frame):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "🙂 PassWord = 'hunter22' and APIKEY:abcdef, passwd=short",
        "token=token: abcdefgh",
        "toKen=abcdefgh ſecret=abcdefgh",
        "AKIA" + "A" * 15 + " xAKIA" + "B" * 16 + "AKIA" + "C" * 16,
        "a" * 23 + " " + "a" * 24 + ' secret": "' + "b" * 30,
        "filler " * 50_000 + "api_key=at-the-end",
        "filler " * 50_000 + "api_key=at-the-end",
    ]
    findings = scan_texts(frame, texts)
    assert findings == [find_pattern_spans(text or "") for text in texts]
    assert findings[len(corpus.EDGE_CASE_TEXTS)] == [
        ("assign", 2, 22),
        ("assign", 28, 41),
    ]


def test_detects_standalone_keys_but_not_long_words(frame):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ALPHABETS[encoding], k=length))
        for encoding in ("upper_hex", "base32", "base62", "base64")
        for length in (32, 44, 120) * 5
    ]
    syllables = "th he an er on re ing tion ble st ou ea ly nd".split()
    non_secrets = [
        "".join(rng.choices(syllables, k=rng.randint(9, 14))) for _ in range(3000)
    ]
    non_secrets += [
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications",
        "-" * 60,
    ]
    findings = scan_texts(
        frame, [f"{' '.join(corpus.words(20, 3))} {t}." for t in keys + non_secrets]
    )
    start = len(" ".join(corpus.words(20, 3))) + 1
    detected = [
        spans == [("random", start, start + len(key))]
        for key, spans in zip(keys, findings)
    ]
    assert np.mean(detected) > 0.85
    assert sum(map(len, findings[len(keys) :])) <= 1


def slugs(count: int, length: int) -> list[str]:
    rng = random.Random(5)
    words = corpus.words(2000, 5)
    return [
        "-".join(rng.choices(words, k=length // 3 + 1))[:length] for _ in range(count)
    ]


def make_url_safe_keys(count: int, length: int) -> list[str]:
    # Synthetic keys. The trailing dash gives them the same inferred encoding as a slug.
    rng = random.Random(6)
    return [
        "".join(rng.choices(ALPHABETS["base64url"], k=length - 1)) + "-"
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "crowd", ["one rule", "one slug", "slugs", "slugs and numbers"]
)
def test_detects_rare_keys_among_tokens_of_same_encoding_and_length(frame, crowd):
    repeated = {"one rule": ["-" * 43], "one slug": slugs(1, 43)}
    tokens = repeated[crowd] * 100_000 if crowd in repeated else slugs(100_000, 43)
    texts = [
        " ".join(tokens[start : start + 100]) for start in range(0, len(tokens), 100)
    ]
    texts.append(" ".join(corpus.words(20_000, 7)))
    if crowd == "slugs and numbers":
        texts.append(" ".join(map(str, range(5000))))
    findings = scan_texts(frame, make_url_safe_keys(5, 43) + texts)
    assert findings == [[("random", 0, 43)]] * 5 + [[]] * len(texts)


@pytest.mark.parametrize(
    "encoding, before, after",
    [("base62", "/", "/"), ("base64url", "/", "/"), ("base62", "-", "_")],
)
def test_redacts_keys_inside_long_paths(frame, encoding, before, after):
    rng, folders = random.Random(10), slugs(3000, 24)
    # Synthetic keys.
    keys = ["".join(rng.choices(ALPHABETS[encoding], k=32)) for _ in range(100)]
    paths = [
        "https://example.test/" + "/".join(rng.sample(folders, 3)) for _ in range(3000)
    ]
    templates = [
        f"{path}{before}#{after}{folder}/index.html"
        for path, folder in zip(paths, folders)
    ]
    texts = [text.replace("#", key) for text, key in zip(templates, keys)]
    clean_texts = [*paths, " ".join(corpus.words(20_000, 7))]
    docs_df = frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts + clean_texts)))
    redacted_df = docs_df.select(
        "doc_id", redacted("text", fit_thresholds(docs_df), "#")
    )
    _, masked = zip(*sorted(redacted_df.collect()))
    assert (
        sum(map(str.__eq__, masked[:100], templates)) >= 95
        and list(masked[100:]) == clean_texts
    )


@pytest.mark.parametrize("encoding, sign", [("base64", "/"), ("base64url", "-")])
def test_detects_keys_containing_separators_inside_paths(frame, encoding, sign):
    rng, folders = random.Random(11), slugs(3000, 24)
    # Synthetic keys. No single segment of a key is long enough to be a candidate.
    keys = ["".join(rng.choices(ALPHABETS[encoding], k=38)) for _ in range(100)]
    keys = [sign.join([key[:17], key[17:20], key[20:]]) for key in keys]
    paths = [
        "https://example.test/" + "/".join(rng.sample(folders, 3)) for _ in folders
    ]
    texts = [sign.join(parts) for parts in zip(paths, keys, folders)]
    findings = scan_texts(frame, [*texts, *paths, " ".join(corpus.words(20_000, 7))])

    def compute_coverage(key: str, text: str, spans: list[tuple]) -> float:
        positions = range(text.index(key), text.index(key) + len(key))
        return np.mean(
            [any(start <= pos < end for _, start, end in spans) for pos in positions]
        )

    assert (
        sum(
            coverage >= 0.8 for coverage in map(compute_coverage, keys, texts, findings)
        )
        >= 95
    )
    assert all(
        prev[2] <= curr[1] for spans in findings for prev, curr in pairwise(spans)
    )
    assert not any(findings[len(keys) :])


def test_distinguishes_rare_keys_from_random_looking_compound_words(frame):
    rng = random.Random(8)
    words = corpus.words(20_000, 8)
    # Synthetic keys.
    keys = ["".join(rng.choices(ALPHABETS["base36"], k=32)) for _ in range(5)]
    compounds = " ".join("".join(rng.choices(words, k=16))[:32] for _ in range(100_000))
    findings = scan_texts(frame, [*keys, compounds, " ".join(words)])
    assert findings == [[("random", 0, 32)]] * 5 + [[], []]


def test_duplicate_candidates_do_not_change_thresholds(frame):
    def fit_on_texts(texts: list[str]) -> np.ndarray:
        return fit_thresholds(
            frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(4)
        )

    texts = make_url_safe_keys(3, 24) + slugs(20, 24)
    baseline = fit_on_texts(texts)
    assert baseline.any() and np.array_equal(
        baseline, fit_on_texts(texts + texts[:1] * 50 + texts[-1:] * 5000)
    )


def test_detects_single_key_without_other_text(frame):
    key = "".join(random.Random(4).choices(ALPHABETS["base62"], k=48))
    assert scan_texts(frame, [key]) == [[("random", 0, 48)]]
    assert scan_texts(frame, []) == []


def test_redaction_masks_overlapping_spans_once(frame):
    texts = [
        None,
        "",
        "clean",
        f"é token={'ab12' * 8} then {'f' * 24}",
        "secret=abcdef",
    ]
    docs_df = frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts)))
    masked = dict(
        docs_df.select(
            "doc_id", redacted("text", fit_thresholds(docs_df), "#")
        ).collect()
    )
    assert masked == dict(enumerate([None, "", "clean", "é # then #", "#"]))


def test_sample_documents_contain_only_known_secret_patterns(spark, given_data):
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, given_data).collect()
    }
    for document in read_rows(given_data, "documents"):
        spans, row = find_pattern_spans(document["text"]), findings.pop(
            document["doc_id"]
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert not findings
