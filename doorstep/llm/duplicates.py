"""Deduplicate a corpus: near-duplicate documents by SimHash, repeated passages by Rabin-Karp."""

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.operators.graph import connected_components
from doorstep.sources.storage import ensure_checkpoint_dir

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE_CHARS}]".encode())
SHINGLE_SEED = 42

# Shingle text in slices of about this many bytes, as each word takes roughly 150 bytes of memory.
SLICE_BYTES = 250_000

# Odd base of the Rabin-Karp polynomial hash, which is computed modulo 2^64.
RABIN_KARP_BASE = np.uint64(0x9E3779B97F4A7C15)

# A task hashes this many bytes of text at a time, or one document if that is longer.
CHUNK_BYTES = 4_000_000

# A window is frequent if it occurs more than this many times in one document.
FREQUENT_WINDOW_REPEATS = 16

# A window's role within its chunk (see `_hash_and_bucket_windows`). The first two are bucketed by
# hash, the others by document id.
WINDOW_ROLES = PLAIN, ENVOY, ECHO, KNOWN = range(4)

# Maximum number of removal intervals to broadcast, at about 100 bytes each.
BROADCAST_INTERVALS = 500_000


def _iter_shingle_batches(
    utf8: bytes, shingle_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles one slice at a time, carrying trailing words into the next slice."""
    words, start, is_short = [], 0, True
    while start < len(utf8):
        delimiter = WHITESPACE_PATTERN.search(utf8, start + SLICE_BYTES)
        end = delimiter.end() if delimiter else len(utf8)
        words = (
            words[max(len(words) - shingle_size + 1, 0) :]
            + utf8[start:end].lower().split()
        )
        if len(words) >= shingle_size:
            is_short = False
            yield zip(*(words[i:] for i in range(shingle_size)))
        start = end
    if words and is_short:
        yield [words]


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash (Charikar, 2002) of a text's word shingles, ignoring ASCII case.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, counting duplicates. Text
    shorter than a shingle is treated as one shingle. Null or blank text hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        result = []
        for utf8 in texts:
            votes, count = np.zeros(64, np.int32), 0
            for shingles in _iter_shingle_batches(utf8.as_py() or b"", shingle_size):
                hashes = [
                    xxhash.xxh64_digest(b" ".join(words), SHINGLE_SEED)
                    for words in shingles
                ]
                bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                    -1, 64
                )
                votes += bits.sum(axis=0, dtype=np.int32)
                count += len(hashes)
            result.append(
                int.from_bytes(np.packbits(votes > count // 2).tobytes(), signed=True)
            )
        return pa.array(result, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    page_size: int = 1_000,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprint`s within `max_distance` bits.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two close fingerprints differ by
    at most `max_distance // n_segments` bits in at least one segment. Each segment is indexed
    separately, every value probes the Hamming ball of that radius around itself, and the
    resulting candidates are compared on the full fingerprint.

    Hot keys are salted into pages of about `page_size` fingerprints. Each pair of pages is
    compared independently and emits a spanning forest rather than every matching pair. The edges
    therefore preserve connected components, but a single edge may exceed `max_distance`.
    """
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks, hamming_balls = [], []
    for low, high in itertools.pairwise(bounds):
        bits = [1 << bit if bit < 63 else -(1 << bit) for bit in range(low, high)]
        flips = [
            itertools.combinations(bits, n)
            for n in range(max_distance // n_segments + 1)
        ]
        masks.append(sum(bits))
        hamming_balls.append(
            F.array(*(F.lit(sum(f)).cast("long") for f in itertools.chain(*flips)))
        )

    values = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    hot_keys = (
        entries.groupBy("segment", "value")
        .agg(F.ceil(F.count("*") / page_size).alias("pages"))
        .filter(F.col("pages") > 1)
        .checkpoint()
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("pages", F.lit(1)))
    segment_index = (
        entries.join(hot_keys, ["segment", "value"], "left")
        .groupBy("segment", "value", salt.alias("page"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .checkpoint()
    )

    # Compare each pair of pages only once, probing from the lower (value, page).
    probes = (
        segment_index.select(
            "segment",
            F.struct("value", "page").alias("origin"),
            F.col("members").alias("seekers"),
            F.explode(F.array(*hamming_balls)[F.col("segment")]).alias("flip"),
        )
        .withColumn("value", F.col("origin.value").bitwiseXOR(F.col("flip")))
        .filter(F.col("origin.value") <= F.col("value"))
    )
    target = F.struct("value", "page")
    needs_self_comparison = (F.col("origin") == target) & (F.size("members") > 1)
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    page_pairs = (
        probes.join(segment_index, ["segment", "value"])
        .filter((F.col("origin") < target) | needs_self_comparison)
        .repartition(n_partitions, "origin", "value", "page")
        .select("seekers", "members")
    )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for probe_page, target_page in zip(batch["seekers"], batch["members"]):
                left = probe_page.values.to_numpy()
                right = target_page.values.to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                i, j = np.nonzero(distances <= max_distance)
                left_root, right_root = left.copy(), right.copy()
                while (left_root[i] != right_root[j]).any():
                    np.minimum.at(left_root, i, right_root[j])
                    np.minimum.at(right_root, j, left_root[i])
                edges += [np.stack([left, left_root]), np.stack([right, right_root])]
            a, b = np.concatenate(edges, axis=1)
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})

    return page_pairs.mapInArrow(build_spanning_forests, "a long, b long")


def simhash_components(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `fingerprint` and `component_id`.

    Documents are linked if their `simhash` differs in at most `max_distance` bits, and
    `component_id` is the lowest id in the connected component. Each distinct fingerprint is
    searched once, regardless of how many documents share it.

    Returns one row per input row, including duplicates. Blank texts have fingerprint 0 and are
    linked like any other. Null ids are never used as labels, so a component with only null ids has
    a null `component_id`. Long texts are not truncated, empty input returns no rows, and other
    columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    hashed = documents.select(
        "doc_id", simhash(F.col("text"), shingle_size).alias("fingerprint")
    ).checkpoint()
    nodes = (
        hashed.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .checkpoint()
    )

    components = connected_components(find_hamming_edges(nodes, max_distance))
    linked = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint"
    ).checkpoint()
    min_ids = (
        linked.groupBy("component")
        .agg(F.min("first_id").alias("first_id"))
        .checkpoint()
    )
    labels = (
        linked.drop("first_id")
        .join(min_ids, "component")
        .select("fingerprint", "first_id")
        .unionByName(nodes)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("component_id"))
        # AQE only splits a skewed join key if the other side isn't directly an aggregation.
        .checkpoint()
    )
    return hashed.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(documents).withColumn("fingerprint", fingerprint_hex)


def _hash_and_bucket_windows(
    chunk: pa.RecordBatch, window: int, n_buckets: int
) -> pa.RecordBatch:
    """Hash every word window in a chunk of documents, and group the windows by bucket and role.

    A window that also occurs under a lower id in the chunk is a `KNOWN` duplicate. For a frequent
    window in the lowest-id document, the first occurrence is the representative (`ENVOY`), and the
    rest (`ECHO`) inherit its result. All other windows are `PLAIN`. `KNOWN` and `ECHO` windows
    don't need to be partitioned by hash, which limits skew: a chunk sends at most
    `FREQUENT_WINDOW_REPEATS` copies of any window to its hash bucket.
    """
    texts = chunk["text"].to_pylist()
    doc_digests = [b"".join(map(xxhash.xxh3_64_digest, text.split())) for text in texts]
    n_words = np.array([len(digests) // 8 for digests in doc_digests], np.int64)
    word_hashes = np.frombuffer(b"".join(doc_digests) + bytes(8 * window), np.uint64)
    hashes = np.zeros(n_words.sum(), np.uint64)
    for position in range(window):
        hashes *= RABIN_KARP_BASE
        hashes += word_hashes[position : position + len(hashes)]

    starts = np.arange(len(hashes)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    in_bounds = starts + window <= np.repeat(n_words, n_words)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), n_words)[in_bounds]
    hashes = hashes.view(np.int64)[in_bounds]
    starts = starts[in_bounds].astype(np.int32)

    distinct, hash_idx = np.unique(hashes, return_inverse=True)
    min_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, hash_idx, doc_ids)
    is_dup = doc_ids > min_ids[hash_idx]

    is_frequent = (
        np.bincount(hash_idx[~is_dup], minlength=len(distinct))
        > FREQUENT_WINDOW_REPEATS
    )
    frequent_idx = np.flatnonzero(is_frequent[hash_idx] & ~is_dup)
    roles = np.where(is_dup, KNOWN, PLAIN)
    roles[frequent_idx] = ECHO
    roles[frequent_idx[np.unique(hash_idx[frequent_idx], return_index=True)[1]]] = ENVOY

    keys = (
        len(WINDOW_ROLES) * (np.where(roles <= ENVOY, hashes, doc_ids) % n_buckets)
        + roles
    )
    order = np.argsort(
        keys.astype(np.min_scalar_type(len(WINDOW_ROLES) * n_buckets)), kind="stable"
    )
    group_sizes = np.bincount(keys)
    group_keys = np.flatnonzero(group_sizes).astype(np.int32)
    offsets = np.append(0, np.cumsum(group_sizes[group_keys]))
    columns = {"hash": hashes, "doc_id": doc_ids, "start": starts}
    return pa.record_batch(
        {
            "bucket": group_keys // len(WINDOW_ROLES),
            "role": group_keys % len(WINDOW_ROLES),
        }
        | {
            name: pa.ListArray.from_arrays(offsets, col[order])
            for name, col in columns.items()
        }
    )


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower id.

    Each window gets a 64-bit Rabin-Karp hash. Windows are partitioned by hash to find the lowest
    document id for each, and occurrences in later documents are merged into maximal intervals.
    Windows are shuffled as arrays, which takes half the bytes of one row per window. Hash
    collisions are not checked: of n distinct windows, a fraction of about n / 2^65 is removed as
    false positives.

    Returns each row's `doc_id`, `n_words`, the `removed` intervals (`start` and exclusive `end`,
    in words) and the remaining `text`, with each word's trailing whitespace preserved.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows with a
    null id are unchanged and cause no removals from other rows. Rows that share an id are treated
    as one document and have the same intervals removed. Long texts are not truncated, empty input
    returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select("doc_id", "text")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(pc.binary_length(batch["text"])) // CHUNK_BYTES
            _, offsets, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for offset, size in zip(offsets, sizes):
                yield _hash_and_bucket_windows(
                    batch.slice(offset, size), window, n_buckets
                )

    schema = (
        "bucket int, role int, hash array<long>, doc_id array<long>, start array<int>"
    )
    role = F.col("role")
    candidates = (
        documents.dropna()
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(hash_partition, schema)
        .repartitionById(n_buckets, "bucket")
        .select("bucket", "role", F.inline(F.arrays_zip("hash", "doc_id", "start")))
        .withColumn(
            "first_id", F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
        )
        .withColumn(
            "is_repeat", (role == KNOWN) | (F.col("doc_id") > F.col("first_id"))
        )
        .filter(F.col("is_repeat") | (role == ECHO))
        .withColumn("refrain", F.when(role.isin(ENVOY, ECHO), F.col("hash")))
    )
    # Propagate each ENVOY's result to its ECHO rows, reusing the doc_id shuffle the intervals need.
    duplicate_windows = (
        candidates.select("doc_id", "start", "refrain", "is_repeat")
        .repartition("doc_id")
        .withColumn(
            "goes", F.bool_or("is_repeat").over(Window.partitionBy("doc_id", "refrain"))
        )
        .filter("goes")
    )

    start = F.col("start")
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    starts_interval = F.coalesce(
        start - F.lag(start).over(window_spec) > window, F.lit(True)
    )
    ends_interval = F.coalesce(
        F.lead(start).over(window_spec) - start > window, F.lit(True)
    )
    intervals = (
        duplicate_windows.select(
            "doc_id",
            F.when(starts_interval, start).alias("start"),
            F.when(ends_interval, start + window).alias("end"),
        )
        .dropna(how="all", subset=["start", "end"])
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(bound)
                for bound in ("start", "end")
            )
        )
        .select("doc_id", F.arrays_zip("start", "end").alias("removed"))
        .checkpoint()
    )
    if (intervals.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_INTERVALS:
        intervals = F.broadcast(intervals)

    def slice_words_before(interval_idx: Column) -> Column:
        span_start = F.coalesce(F.get("removed", interval_idx - 1).end, F.lit(0))
        span_end = F.coalesce(F.get("removed", interval_idx).start, F.size("words"))
        return F.slice(
            "words", span_start + 1, F.greatest(span_end - span_start, F.lit(0))
        )

    word_pattern = F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*")
    remaining = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size("removed")), slice_words_before)
    )
    is_unchanged = F.col("removed").isNull() | F.col("text").isNull()
    return (
        documents.join(intervals, "doc_id", "left")
        .withColumn(
            "words",
            F.regexp_extract_all(F.coalesce("text", F.lit("")), word_pattern, 0),
        )
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.coalesce("removed", F.array()).alias("removed"),
            F.when(is_unchanged, F.col("text"))
            .otherwise(F.concat_ws("", remaining))
            .alias("text"),
        )
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes per document, and hash the remainder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    space_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), space_pattern, " ")
    )
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_words",
        n_removed.cast("long").alias("n_removed"),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


# DuckDB equivalent of `passage_removals`, comparing words directly rather than by hash.
PASSAGE_REMOVALS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
