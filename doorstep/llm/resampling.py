"""Sample the documents most similar to a target corpus using importance resampling.

Following Xie et al. (2023), unigrams and bigrams are hashed into buckets. Each bucket gets the log
ratio of its frequency in the target to its frequency in the corpus, and a document's weight is the
mean log ratio of its features. Gumbel top-k sampling then selects documents without replacement.

A few frequent features, the *head*, make up most text, so they are hashed once and broadcast: each
word with its CRC-32, and each frequent bigram with its bucket. A word's CRC is also the initial
state for the CRC of any bigram it starts. The *tail* is hashed on the fly. Both paths give the same
bucket, so the head only affects performance, never results. No text is shuffled.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.partitioning import number_rows
from doorstep.sources.storage import materialize_to_storage

# Lowercases A-Z and maps non-alphanumeric ASCII characters to 0, the word delimiter.
BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)

# Texts are processed in chunks of about this many bytes.
SLAB_BYTES = 4_000_000

# Longer words are excluded from the head vocabulary to bound its size in bytes.
HEAD_WORD_BYTES = 64

# Log ratios, weights and noise are fixed-point (thousandths of a natural log), so sums are exact.
SCALE = 1_000


class TokenizedBatch(NamedTuple):
    """A batch of texts as its distinct `words`, plus each token's word index and text index."""

    words: pa.Array
    tokens: np.ndarray
    texts: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram, encoded as first * len(words) + second, and its text index."""
        is_bigram = self.texts[:-1] == self.texts[1:]
        codes = (
            self.tokens[:-1][is_bigram] * len(self.words) + self.tokens[1:][is_bigram]
        )
        return codes, self.texts[1:][is_bigram]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedBatch]]:
    """Tokenize the `text` column into words, in chunks of about `SLAB_BYTES` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.unique(np.cumsum(sizes) // SLAB_BYTES, return_index=True)[1]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            chunk = batch.slice(start, end - start)
            texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            normalized = BYTE_NORMALIZATION_TABLE[
                np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
            ]
            in_word = normalized != 0
            starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
            offsets = np.concatenate([[0], np.cumsum(ends - starts)])
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized[in_word])]
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            words = words.dictionary_encode()
            counts = np.diff(
                np.searchsorted(starts, np.cumsum(sizes[start:end] + 1)), prepend=0
            )
            tokens = words.indices.to_numpy().astype(np.int64)
            yield chunk, TokenizedBatch(
                words.dictionary, tokens, np.repeat(np.arange(len(chunk)), counts)
            )


class Vocabulary(NamedTuple):
    """The head vocabulary: `words` with their CRC `states`, and encoded bigrams with buckets."""

    buckets: int
    max_words: int
    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    def features(self, batch: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and text index of every feature in the batch."""
        head_ids = (
            pc.index_in(batch.words, self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        in_head = head_ids >= 0
        states = np.empty(len(head_ids), np.int64)
        states[in_head] = self.states[head_ids[in_head]]
        states[~in_head] = list(
            map(zlib.crc32, batch.words.filter(~in_head).to_pylist())
        )
        word_buckets = (states % self.buckets)[batch.tokens]
        if self.max_words == 1:
            return word_buckets, batch.texts

        codes, text_indices = batch.pairs()
        unique_codes, inverse_indices = np.unique_inverse(codes)
        first, second = np.divmod(unique_codes, max(len(head_ids), 1))
        both_in_head = in_head[first] & in_head[second]
        keys = np.where(
            both_in_head, head_ids[first] * len(self.words) + head_ids[second], -1
        )
        pair_ids = pc.index_in(keys, self.pairs).fill_null(-1).to_numpy()
        is_known = pair_ids >= 0
        pair_buckets = np.empty(len(pair_ids), np.int64)
        pair_buckets[is_known] = self.pair_buckets[pair_ids[is_known]]
        first = first[~is_known]
        second = second[~is_known]
        tail = zip(batch.words.take(second).to_pylist(), states[first].tolist())
        pair_buckets[~is_known] = [
            zlib.crc32(b" " + w, state) % self.buckets for w, state in tail
        ]
        buckets = np.concatenate([word_buckets, pair_buckets[inverse_indices]])
        return buckets, np.concatenate([batch.texts, text_indices])


def build_head_vocabulary(
    texts: DataFrame, buckets: int, max_words: int, head_size: int
) -> Vocabulary:
    """Hash the `head_size` most frequent features, counting only those repeated within a chunk."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _tokenize_batches(batches):
            is_short = pc.binary_length(batch.words).to_numpy() <= HEAD_WORD_BYTES
            counts = np.bincount(batch.tokens, minlength=len(is_short))
            is_candidate = is_short & (counts > 1)
            features = batch.words.filter(is_candidate).cast(pa.binary())
            counts = counts[is_candidate]
            yield pa.record_batch({"feature": features, "count": counts})
            if max_words > 1 and len(is_short):
                codes, counts = np.unique_counts(batch.pairs()[0])
                first, second = np.divmod(codes, len(is_short))
                is_candidate = is_short[first] & is_short[second] & (counts > 1)
                words = [
                    batch.words.take(ids[is_candidate]).cast(pa.binary())
                    for ids in (first, second)
                ]
                features = pc.binary_join_element_wise(*words, b" ")
                yield pa.record_batch(
                    {"feature": features, "count": counts[is_candidate]}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_features, "feature binary, count long"
    )
    totals = materialize_to_storage(
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")), "features"
    )
    # Without a minimum count, every partition would send `head_size` rows to the final merge task.
    magnitude = F.floor(F.log2("count"))
    min_magnitude = 0
    running_total = 0
    for min_magnitude, n_features in sorted(
        totals.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_features) >= head_size:
            break
    # A bigram is longer and never more frequent than its words, so they always rank ahead of it.
    order = F.desc("count"), F.length("feature"), "feature"
    ranked = totals.filter(magnitude >= min_magnitude).orderBy(*order)
    head = ranked.limit(head_size).toArrow()["feature"].to_pylist()
    word_ids = {
        word: index for index, word in enumerate(w for w in head if b" " not in w)
    }
    pairs = [feature.split(b" ") for feature in head if b" " in feature]
    return Vocabulary(
        buckets,
        max_words,
        pa.array(list(word_ids), pa.large_binary()),
        np.array(list(map(zlib.crc32, word_ids)), np.int64),
        pa.array(
            [word_ids[a] * len(word_ids) + word_ids[b] for a, b in pairs], pa.int64()
        ),
        np.array([zlib.crc32(b" ".join(pair)) % buckets for pair in pairs], np.int64),
    )


def compute_importance_weights(
    documents: DataFrame,
    target: DataFrame,
    buckets: int = 10_000,
    max_words: int = 2,
    head_size: int = 65_536,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (floored mean log ratio).

    Features are space-joined n-grams of up to `max_words` words (1 or 2). If a bucket holds s of
    the documents' S features and t of the target's T features, its scaled log ratio is

        floor(1000 * ln((t + 1) * (S + buckets) / ((s + 1) * (T + buckets)))).

    Null or empty texts have no features and weight 0. Long texts are not truncated and need about
    ten times their size in memory. Duplicate rows are each counted, ids may be null or duplicated,
    and every row is returned. An empty target is treated as uniform. Other columns are ignored.
    """
    if max_words not in (1, 2):
        raise ValueError("features are runs of 1 or 2 words")
    sc = documents.sparkSession.sparkContext
    # Broadcast a plain tuple: pickle refers to classes by name and executors may lack this package.
    head = sc.broadcast(
        tuple(build_head_vocabulary(documents, buckets, max_words, head_size))
    )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for _, batch in _tokenize_batches(batches):
            totals += np.bincount(
                Vocabulary(*head.value).features(batch)[0], minlength=buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    def compute_smoothed_counts(texts: DataFrame) -> np.ndarray:
        partial_counts = texts.select("text").mapInArrow(
            count_buckets, "bucket long, count long"
        )
        bucket_ids, counts = (
            partial_counts.groupBy("bucket").sum("count").toArrow().columns
        )
        totals = np.ones(buckets, np.int64)
        totals[bucket_ids.to_numpy()] += counts.to_numpy()
        return totals

    source_counts = compute_smoothed_counts(documents)
    target_counts = compute_smoothed_counts(target)
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    log_ratios = sc.broadcast(np.floor(SCALE * np.log(ratios)).astype(np.int64))

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch in _tokenize_batches(batches):
            features, text_indices = Vocabulary(*head.value).features(batch)
            n_features = np.bincount(text_indices, minlength=len(rows))
            totals = np.zeros(len(rows), int)
            np.add.at(totals, text_indices, log_ratios.value[features])
            stats = {"n_words": np.bincount(batch.texts, minlength=len(rows))}
            stats |= {
                "n_features": n_features,
                "weight": totals // np.maximum(n_features, 1),
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **stats})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the seed and `doc_id`, so sampling is reproducible."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def sample_documents(
    weights: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a `score` to the output of `compute_importance_weights`, and a `rank` to sampled rows.

    Samples `percent` percent (rounded down) of the rows with at least `min_words` words, ranked
    from 1 by descending score. Ties go to the smaller id, then the shorter text; a null id sorts
    last and is hashed as an empty string for its noise. Every row is returned, and duplicate rows
    get distinct ranks. Only rows at or above the cutoff score are sorted.
    """
    scored = materialize_to_storage(
        weights.withColumn("score", F.col("weight") + _gumbel_noise(seed)), "scores"
    )
    is_eligible = F.col("n_words") >= min_words
    # Safe to collect: scores are fixed-point logarithms with at most about 10^5 distinct values.
    histogram = scored.filter(is_eligible).groupBy("score").count().toArrow()
    scores, counts = [
        c.to_numpy() for c in histogram.sort_by([("score", "descending")]).columns
    ]
    sample_size = percent * int(counts.sum()) // 100
    null_rank = F.lit(None).cast("long")
    if sample_size == 0:
        return scored.withColumn("rank", null_rank)

    cutoff_score = int(
        scores[min(np.searchsorted(counts.cumsum(), sample_size), len(scores) - 1)]
    )
    is_candidate = is_eligible & (F.col("score") >= cutoff_score)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features"]
    ranked = number_rows(scored.filter(is_candidate), order, "rank")
    return ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    ).unionByName(scored.filter(~is_candidate).withColumn("rank", null_rank))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by unigram similarity to the benchmark and sample 10%."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ranked = sample_documents(
        compute_importance_weights(documents, benchmark, max_words=1)
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
