"""Test near-duplicate detection and passage deduplication against brute-force references."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from doorstep.llm import duplicates
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_simhash(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = ((a, b) for a in fingerprints for b in fingerprints)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_connected_components(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints, 3))
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, other in rows_with_id if other in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def test_simhash_components_handle_edge_cases_and_near_duplicates(corpus, odd_rows):
    rng = random.Random(3)
    base_text = generate_text(rng, 800)
    rows = odd_rows + [
        (1000 + i, f"{base_text} {generate_text(rng, i % 9)}") for i in range(40)
    ]
    expected = reference_connected_components(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 1000
            }
        )
        > 5
    )
    expected_signed = [
        (doc_id, (f + 2**63) % 2**64 - 2**63, component_id)
        for doc_id, f, component_id in expected
    ]
    assert_rows_equal(duplicates.simhash_components(corpus(rows)), expected_signed)


@pytest.mark.parametrize("slice_bytes", [1, 7, 100])
def test_simhash_is_independent_of_slice_size(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(duplicates, "SLICE_BYTES", slice_bytes)
    rng = random.Random(7)
    fragments = ["Ab", "é", "x" * 20, "\u00a0", " ", " ", "\n", "\t" * 12]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=size)) for size in [*range(12)] * 9 + [900]),
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    expected_signed = [
        (text, (reference_simhash(text) + 2**63) % 2**64 - 2**63) for text in texts
    ]
    assert_rows_equal(df.select("text", duplicates.simhash(df.text)), expected_signed)


@pytest.mark.parametrize(
    "distance, segments, page_size", [(3, 2, 1000), (3, 2, 4), (6, 3, 10)]
)
def test_hamming_edges_preserve_connected_components(
    spark, distance, segments, page_size
):
    rng = random.Random(4)
    cluster_centers = [0, -1, -(2**63), *(rng.getrandbits(63) for _ in range(10))]
    bit_masks = [*(1 << bit for bit in range(63)), -(2**63)]
    neighbors = (
        rng.choice(cluster_centers) ^ sum(rng.sample(bit_masks, rng.randint(0, 5)))
        for _ in range(500)
    )
    fingerprints = sorted(set(neighbors))
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = duplicates.find_hamming_edges(df, distance, segments, page_size).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_hamming_edges_are_pruned_in_dense_components(spark):
    df = spark.range(2048).toDF("fingerprint")
    edge_count = duplicates.find_hamming_edges(df).distinct().count()
    assert edge_count < len(find_near_duplicate_pairs(range(2048), 3)) / 20


def test_near_duplicate_groups_match_reference_on_typical_documents(spark, typical_dir):
    documents = pq.read_table(f"{typical_dir}/documents.parquet").to_pydict()
    expected = reference_connected_components(
        zip(documents["doc_id"], documents["text"])
    )
    result_df = duplicates.near_duplicate_groups(spark, typical_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_rows_equal(
        result_df,
        [(doc_id, f"{f:016x}", component_id) for doc_id, f, component_id in expected],
    )


@pytest.mark.parametrize("large", [False, True])
def test_passage_removals_match_reference_sql(
    spark, odd_rows, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(duplicates, "BROADCAST_INTERVALS", 0)
        monkeypatch.setattr(duplicates, "CHUNK_BYTES", 500)
    rng = random.Random(5)
    passages = [generate_text(rng, length) for length in (12, 13, 14, 60)] + [
        "la " * 20,
        "\n",
        "\t",
    ]
    rows = [row for row in set(odd_rows) if row[0] is not None] + [
        (
            i,
            " ".join(
                f"{rng.choice(passages)} {generate_text(rng, rng.randint(0, 2))}"
                for _ in range(4)
            ),
        )
        for i in rng.sample(range(1000, 2000), 60)
    ]
    documents = pa.table(list(zip(*rows)), names=["doc_id", "text"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = duckdb.sql(duplicates.PASSAGE_REMOVALS_SQL).fetchall()
    assert sum(row[2] > 0 for row in expected) > 40
    assert_rows_equal(duplicates.passage_removals(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("chunk_bytes", [1, 2_000, 10**6])
def test_repeats_within_a_document_are_all_kept_or_all_removed(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(duplicates, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(6)
    passage_a = generate_text(rng, 13)
    passage_b = generate_text(rng, 15)

    def repeat_passage(passage):
        return " ".join(f"{passage} {generate_text(rng, 2)}" for _ in range(25))

    rows = [
        (9, repeat_passage(passage_a)),
        (4, repeat_passage(passage_b)),
        (7, repeat_passage(passage_b)),
        (2, passage_a),
    ]
    rows += [(i, "la " * 200) for i in (30, 10, 20)] + [
        (40, f"{repeat_passage(passage_a)} {'do ' * 99}")
    ]
    documents = pa.table(list(zip(*rows)), names=["doc_id", "text"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = duckdb.sql(duplicates.PASSAGE_REMOVALS_SQL).fetchall()
    assert {row[0] for row in expected if row[2] >= 200} == {7, 9, 20, 30, 40}
    assert_rows_equal(duplicates.passage_removals(spark, str(tmp_path)), expected)


def test_repeated_passage_does_not_cause_bucket_skew():
    bucket_sizes = Counter()
    for doc_id in range(64):
        chunk = pa.record_batch({"doc_id": [doc_id], "text": [b"la " * 1_012]})
        for row in duplicates._hash_and_bucket_windows(chunk, 13, 16).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["start"])
    assert bucket_sizes.total() == 64_000
    assert max(bucket_sizes.values()) < 1.1 * 64_000 / 16


def test_keeps_passage_in_first_document_and_preserves_line_breaks(corpus):
    rows = [
        (2, "title\na b c d\nend"),
        (2, "title\na b c d\nend"),
        (1, "a b c d a b c"),
        (None, "a b c"),
        (3, "A b c"),
        (4, None),
    ]
    result = duplicates.remove_repeated_passages(corpus(rows), window=3).collect()
    assert sorted(
        (row.doc_id or 0, list(map(tuple, row.removed)), row.text) for row in result
    ) == [
        (0, [], "a b c"),
        (1, [], "a b c d a b c"),
        (2, [(1, 5)], "title\nend"),
        (2, [(1, 5)], "title\nend"),
        (3, [], "A b c"),
        (4, [], None),
    ]


def test_empty_input_returns_empty_results(corpus):
    assert duplicates.simhash_components(corpus([])).collect() == []
    assert duplicates.remove_repeated_passages(corpus([])).collect() == []
