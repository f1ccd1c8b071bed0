"""Tests for importance resampling against a reference that hashes every feature directly."""

import hashlib
import math
import pickle
import random
import re
import string
import zlib
from collections import Counter

import pytest

from doorstep.llm import resampling
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TARGET_DOCUMENTS = [
    (None, None),
    (1, ""),
    *[(2, generate_text(random.Random(n), 30) + " École") for n in range(20)],
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_weights(rows, target_rows, n_buckets, max_words):
    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, max_words + 1)
        ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source, target = [
        Counter(f for _, text in docs for f in hash_ngrams(text))
        for docs in (rows, target_rows)
    ]
    ratios = [
        (target[b] + 1)
        * (source.total() + n_buckets)
        / ((source[b] + 1) * (target.total() + n_buckets))
        for b in range(n_buckets)
    ]
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        yield doc_id, len(tokenize(text)), len(log_ratios), sum(log_ratios) // max(
            len(log_ratios), 1
        )


def gumbel_noise(doc_id):
    digest = hashlib.sha256(
        f"2024:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_sample(weights, percent):
    scored = [(*row, row[3] + gumbel_noise(row[0])) for row in weights]
    eligible = [row for row in scored if row[1] >= 20]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0], row[2]))
    sample_size = percent * len(eligible) // 100
    ranked = [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible, 1)
    ]
    return ranked + [(*row, None) for row in scored if row[1] < 20]


@pytest.mark.parametrize(
    "max_words, head_size", [(1, 30), (2, 0), (2, 200), (2, 10**6)]
)
def test_weights_match_reference_for_any_head_size(
    corpus, odd_rows, monkeypatch, max_words, head_size
):
    monkeypatch.setattr(resampling, "SLAB_BYTES", 5_000)
    input_dfs = corpus(odd_rows), corpus(TARGET_DOCUMENTS)
    weights = resampling.compute_importance_weights(
        *input_dfs, 997, max_words, head_size
    )
    assert_rows_equal(
        weights, reference_weights(odd_rows, TARGET_DOCUMENTS, 997, max_words)
    )


def test_head_vocabulary_contains_frequent_words_and_bigrams(corpus):
    rows = [(1, "Big cat, big cat; big dog. BIG CAT rare " + ("x" * 100 + " ") * 9)]
    head = resampling.build_head_vocabulary(corpus(rows), 100, 2, head_size=3)
    assert head.words.to_pylist() == [b"big", b"cat"]
    assert head.states.tolist() == [zlib.crc32(b"big"), zlib.crc32(b"cat")]
    assert head.pair_buckets.tolist() == [zlib.crc32(b"big cat") % 100]


def test_broadcasts_do_not_require_package_on_executors(spark, corpus, monkeypatch):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda v: payloads.append(v) or broadcast(v)
    )
    resampling.compute_importance_weights(
        corpus(TARGET_DOCUMENTS), corpus(TARGET_DOCUMENTS)
    )
    assert payloads and b"doorstep" not in pickle.dumps(payloads)


def test_importance_sample_matches_reference(spark, corpus, odd_rows, tmp_path):
    corpus(odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    corpus(TARGET_DOCUMENTS).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = resampling.importance_sample(spark, str(tmp_path))
    assert result.dtypes == [
        (n, "bigint") for n in "doc_id n_features weight score rank".split()
    ]
    expected = reference_sample(
        reference_weights(odd_rows, TARGET_DOCUMENTS, 10_000, 1), 10
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(result, [(row[0], *row[2:]) for row in expected])


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_breaks_ties_by_ascending_doc_id(spark, percent):
    rows = [
        (doc_id, 20, 20, -gumbel_noise(doc_id)) for doc_id in [*range(30), 14, 14, None]
    ]
    rows.append((99, 19, 19, 10**6))
    weights = spark.createDataFrame(
        rows, "doc_id long, n_words long, n_features long, weight long"
    )
    assert_rows_equal(
        resampling.sample_documents(weights, percent), reference_sample(rows, percent)
    )


def test_handles_empty_source_or_target(corpus):
    weights = resampling.compute_importance_weights(
        corpus([]), corpus(TARGET_DOCUMENTS)
    )
    assert resampling.sample_documents(weights).collect() == []
    weights = resampling.compute_importance_weights(
        corpus(TARGET_DOCUMENTS), corpus([])
    )
    assert_rows_equal(weights, reference_weights(TARGET_DOCUMENTS, [], 10_000, 2))
