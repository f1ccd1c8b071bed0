"""Fingerprint texts by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is split into short phrases, each identified by a content hash. The hash sequence is split
recursively until a single root remains. Each boundary depends only on a few neighbouring symbols,
so a passage produces the same interior phrases at any offset in any text.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The constants of the SplitMix64 generator: its increment and its two multipliers.
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Level 1 phrases average three characters and are common to all texts; level 2 averages nine.
SKETCH_MIN_LEVEL = 2
SKETCH_SIZE = 128

# Parse texts in chunks of about this many characters so the arrays fit in the CPU cache.
CHUNK_CHARACTERS = 200_000


def _splitmix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _parse_phrase_levels(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's phrase offsets in the concatenated texts, phrase hashes and root mask."""
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.arange(len(symbols))
    is_first = np.zeros(len(symbols) + 1, bool)
    is_first[np.cumsum([0, *map(len, texts)])] = True
    is_first = is_first[:-1]
    position_weights = _splitmix64(np.arange(1, 17, dtype=np.uint64)) | 1

    while len(symbols):
        # Run-length encode first, because coin tossing requires adjacent symbols to differ.
        run_starts = np.flatnonzero(is_first | (symbols != np.roll(symbols, 1)))
        run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
        symbols = symbols[run_starts] + run_lengths * SPLITMIX_INCREMENT
        starts = starts[run_starts]
        is_first = is_first[run_starts]

        # Deterministic coin tossing (Cole and Vishkin): a label encodes the index and value of the
        # lowest bit in which a symbol differs from its predecessor. Four rounds leave six possible
        # labels, and adjacent labels still differ.
        labels = symbols = _splitmix64(symbols)
        for _ in range(4):
            diff_bits = (labels ^ np.roll(labels, 1)) | is_first
            bit_index = np.bitwise_count(diff_bits ^ (diff_bits - 1)) - 1
            labels = 2 * bit_index + ((labels >> bit_index).astype(np.uint8) & 1)

        is_local_max = (
            (labels > np.roll(labels, 1))
            & (labels > np.roll(labels, -1))
            & ~np.roll(is_first, -1)
        )
        boundaries = np.flatnonzero(is_first | is_local_max)
        positions = np.arange(len(symbols)) - np.repeat(
            boundaries, np.diff(boundaries, append=len(symbols))
        )
        symbols = _splitmix64(
            np.add.reduceat(symbols * position_weights[positions], boundaries)
        )
        starts = starts[boundaries]
        is_first = is_first[boundaries]

        is_root = is_first & np.roll(is_first, -1)
        yield starts, symbols, is_root
        if is_root.any():
            symbols = symbols[~is_root]
            starts = starts[~is_root]
            is_first = is_first[~is_root]


def _iter_phrases(texts: pa.Array, min_level: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's phrase levels, offsets and hashes, always ending with its root."""
    strings = [text or "" for text in texts.to_pylist()]
    texts_with_end_offsets = zip(itertools.accumulate(map(len, strings)), strings)
    for _, group in itertools.groupby(
        texts_with_end_offsets, lambda pair: pair[0] // CHUNK_CHARACTERS
    ):
        chunk = [text for _, text in group]
        offsets = np.cumsum([0, *map(len, chunk)])
        phrases_by_level = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for level, (starts, hashes, is_root) in enumerate(
            _parse_phrase_levels(chunk), 1
        ):
            mask = is_root | (level >= min_level)
            phrases_by_level.append(
                (np.full(mask.sum(), level), starts[mask], hashes[mask])
            )
        levels, starts, hashes = map(np.concatenate, zip(*phrases_by_level))
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        order = np.argsort(text_indices, kind="stable")
        ends = np.cumsum(np.bincount(text_indices, minlength=len(chunk)))
        for offset, phrase_indices in zip(offsets, np.split(order, ends[:-1])):
            yield levels[phrase_indices], starts[phrase_indices] - offset, hashes[
                phrase_indices
            ]


def phrase_signatures(documents: DataFrame, min_level: int = 4) -> DataFrame:
    """Return `doc_id`, `level`, `start` and `name` for each phrase at `min_level` or above.

    Join on `name`, the phrase hash, to find passages shared between documents. `start` is a
    zero-based code point offset, and a level k phrase spans about 3^k code points. Rows are parsed
    independently, regardless of id. Null or empty text has no phrases; any other text produces at
    least its root, whatever its length. Empty input returns no rows, and other columns are ignored.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _iter_phrases(batch["text"], min_level)
            for doc_id, (levels, starts, hashes) in zip(batch["doc_id"], phrases):
                columns = [
                    pa.repeat(doc_id, len(hashes)),
                    levels,
                    starts,
                    hashes.view(np.int64),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "level", "start", "name"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute_signatures, "doc_id long, level long, start long, name long"
    )


def fingerprint(text: Column) -> Column:
    """Return a text's hex-encoded fingerprint in the form `<root hash>:<bottom-k sketch>`.

    The root hash identifies exact duplicates. The sketch holds the `SKETCH_SIZE` smallest phrase
    hashes and is used to estimate similarity. Null text is treated as empty and has root hash 0.
    Long texts are parsed in linear time, without truncation.
    """

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        result = []
        for _, _, hashes in _iter_phrases(texts, SKETCH_MIN_LEVEL):
            hashes = hashes if len(hashes) else np.zeros(1, np.uint64)
            sorted_hashes = np.sort(hashes.astype(np.uint32))
            sketch = sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ][:SKETCH_SIZE]
            result.append(
                f"{hashes[-1]:016x}:{sketch.astype('>u4').tobytes().hex(',', 4)}"
            )
        return pa.array(result, pa.string())

    return fingerprints(text)


def estimate_jaccard(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints."""
    a, b = (F.split(F.substring_index(column, ":", -1), ",") for column in (a, b))
    union_sketch = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(F.array_intersect(a, b), union_sketch)) / F.size(
        union_sketch
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every document row, including duplicates."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
