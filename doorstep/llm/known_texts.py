"""Detect benchmark contamination by finding benchmark items inside documents.

The search uses only built-in Spark functions. It joins the corpus to a broadcast index, shuffles
only the candidate positions, and then verifies the candidates against the original words.
Candidates join back to their row on a hash of its ID and text, so null and duplicate IDs need no
special handling.

Expensive arrays are exploded with the `_outer` generators. With a non-outer generator, Spark adds
a filter on the array's size, which evaluates the array a second time.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.sources.storage import ensure_checkpoint_dir, materialize_to_storage

# Maximum number of candidate positions to broadcast. Each takes under 100 bytes.
BROADCAST_PLACES = 500_000

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is
# tokenized as a word. Matching a-z first is only an optimization.
UNSPACED_SCRIPT_CHARS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD_CHARS = r"\p{L}\p{M}\p{N}"
BENCHMARK_WORD_PATTERN = (
    rf"[a-z[{WORD_CHARS}&&[^{UNSPACED_SCRIPT_CHARS}]]]+|(?! )[{WORD_CHARS}]"
)

# Words up to this length are hashed together with the next word. Otherwise, a few common words
# would dominate the SimHash and make unrelated windows look similar.
SHORT_WORD_LENGTH = 3

# Windows start and end at multiples of this many words.
STRIDE = 4

# Generated code grows with the largest window, and the JVM won't JIT methods over 8,000 bytes.
WINDOW_SIZES = [*range(4, 24, 4), *range(24, 88, 8)]

# Windows that start in the same segment of this many words are computed from a single row.
SEGMENT_WORDS = 2_048

# Bit offsets of the four 16-bit blocks used to index fingerprints.
BLOCK_SHIFTS = (0, 16, 32, 48)


def _window_stride(size: Column) -> Column:
    """Return the stride between document windows of `size` words. Larger windows can be sparser."""
    return STRIDE * F.when(size < 6 * STRIDE, 1).when(size < 12 * STRIDE, 2).otherwise(
        4
    )


def _max_window_size(run: Column) -> Column:
    """Return the largest size for which any `run` consecutive words contain a document window.

    The last word of the run is excluded because its hash may depend on the following word.
    """
    valid_sizes = F.filter(
        F.lit(WINDOW_SIZES), lambda size: size + _window_stride(size) <= run
    )
    return F.coalesce(F.array_max(valid_sizes), F.lit(STRIDE))


def _full_adder(a: str, b: str, c: str) -> tuple[str, str]:
    """Return SQL expressions for the bitwise sum and carry of three longs."""
    return f"({a} ^ {b} ^ {c})", f"(({a} & {b}) | (({a} ^ {b}) & {c}))"


def _window_fingerprints(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode an array of word `hashes` into windows: `start`, `size` and SimHash `fingerprint`.

    Bit-sliced counters tally all 64 bit positions at once: plane n holds bit n of each count.
    Each projection extends the window at every start by one stride, so all sizes share the work
    and all of it runs as generated code. Higher-order array functions would be interpreted.
    """
    key_cols = [name for name in texts.columns if name != "hashes"]
    segments = F.transform(
        F.sequence(F.lit(0), F.size("hashes"), F.lit(SEGMENT_WORDS)),
        lambda pos: F.struct(
            pos.alias("at"),
            F.slice("hashes", pos + 1, SEGMENT_WORDS + max(sizes)).alias("part"),
        ),
    )
    starts = F.sequence(
        F.lit(0), F.least(F.size("part"), F.lit(SEGMENT_WORDS - 1)), F.lit(STRIDE)
    )
    windows = texts.select(*key_cols, F.inline_outer(segments))
    windows = windows.withColumn("first", F.explode_outer(starts))

    planes = ["0L", "0L"]
    for size in range(STRIDE, max(sizes) + 1, STRIDE):
        a, b, c, d = [
            f"coalesce(get(part, first + {i}), 0L)" for i in range(size - STRIDE, size)
        ]
        ones, first_carry = _full_adder(planes[0], a, b)
        ones, second_carry = _full_adder(ones, c, d)
        twos, carry = _full_adder(planes[1], first_carry, second_carry)
        sums = [ones, twos]
        for plane in planes[2:]:
            sums.append(f"({plane} ^ {carry})")
            carry = f"({plane} & {carry})"
        planes = [f"plane{bit}" for bit in range(size.bit_length())]
        windows = windows.withColumns(dict(zip(planes, map(F.expr, [*sums, carry]))))
        if size in sizes:
            # Test whether each count exceeds half the size, from the least significant bit up.
            majority = "0L"
            for bit, plane in enumerate(planes):
                majority = (
                    f"({majority} {'&' if size // 2 >> bit & 1 else '|'} {plane})"
                )
            windows = windows.withColumn(f"size{size}", F.expr(majority))

    fingerprints = F.posexplode(F.array(*(f"size{size}" for size in sizes))).alias(
        "place", "fingerprint"
    )
    return (
        windows.select(
            *key_cols, "at", "first", F.size("part").alias("length"), fingerprints
        )
        .withColumn("size", F.lit(sizes)[F.col("place")])
        .filter(F.col("first") + F.col("size") <= F.col("length"))
        .select(
            *key_cols,
            (F.col("at") + F.col("first")).alias("start"),
            "size",
            "fingerprint",
        )
    )


def _find_short_passages(
    texts: DataFrame, items: DataFrame, max_broadcast_rows: int
) -> DataFrame | None:
    """Find exact matches of single-shingle items, or return None if `items` is empty.

    The SimHash of one shingle is its hash, and no other shingle is similar, so the radius is 0.
    """
    length_counts = dict(items.groupBy("item_words").count().collect())
    if not length_counts:
        return None
    items = items.select("item_id", "item_words", F.col("words").alias("wanted"))
    if sum(length_counts.values()) <= max_broadcast_rows:
        items = F.broadcast(items)

    def build_window(start: Column, size: int) -> Column:
        words = F.array(*(F.get("words", start + offset) for offset in range(size)))
        return F.struct(start.alias("start"), words.alias("window"))

    windows = F.transform(
        "words",
        lambda _, i: F.array(*(build_window(i, size) for size in length_counts)),
    )
    return (
        texts.select("doc_id", F.inline_outer(F.flatten(windows)))
        .join(items, F.xxhash64("window") == F.xxhash64("wanted"))
        .filter(F.col("window") == F.col("wanted"))
        .select(
            "doc_id",
            "item_id",
            "start",
            (F.col("start") + F.col("item_words")).alias("end"),
        )
        .withColumn("similarity", F.lit(1.0))
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    index_rows: int = 1_000_000,
    forgiven_edits: int = 1,
) -> DataFrame:
    """Find document passages that are exact or near duplicates of a benchmark item.

    Texts are tokenized into lowercase alphanumeric words, or into characters for scripts without
    spaces. Document windows have a stride of 4, 8 or 16 words, depending on their size. Each item
    uses the largest of `WINDOW_SIZES` that fits at every offset within that stride, so wherever
    the item occurs, one of its windows aligns with a document window. For items under 8 words,
    the smallest windows start at every word. An item shorter than a shingle, or than 5 words, is
    treated as a single shingle and must match exactly.

    Two fingerprints within Hamming distance `radius` differ by at most `radius // 4` bits in one
    of their four blocks. The index holds all variants of each block within that distance, so an
    equi-join finds every such pair. An index larger than about `index_rows` is broadcast in
    shards, in which case the corpus is fingerprinted once and its windows are materialized.

    A single changed word can move a fingerprint outside the radius. However, a sufficiently similar
    passage has few edits and therefore a long unedited run. Items are also indexed by anchors:
    windows that fit in such a run and must match exactly. No copy with substituted, inserted or
    deleted words is then missed, provided that its shingles and the item's all have equal weight.

    Each hit defines a region: the item's span, padded on both sides by the maximum number of words
    inserted in a similar passage. Candidate passages start and end at the boundaries of a run of
    the item's shingles, or of that span. The best candidate is kept if the exact weighted Jaccard
    similarity of its shingles and the item's reaches `min_similarity`, which must be positive. A
    shingle's weight is its count divided by the number of items containing it, which down-weights
    common prompt templates.

    One substitution changes `shingle_words` shingles, enough to take an item under 49 words below
    0.8. Each item's threshold is therefore lowered to its similarity after `forgiven_edits` edits,
    provided they always leave an 8-word run for an anchor. For one edit, this requires 16 words.

    Returns `doc_id`, `item_id`, word offsets `start` and `end` (exclusive), and `similarity`. Ties
    within a region are broken by earliest start, then shortest length. Null texts and items, those
    with no words, and empty tables produce no matches. Long texts are not truncated. Null IDs are
    preserved, results are deduplicated, and other columns are ignored.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be positive")
    ensure_checkpoint_dir(documents.sparkSession)
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(BENCHMARK_WORD_PATTERN), 0
    )
    hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(
            word, F.when(F.length(word) <= SHORT_WORD_LENGTH, F.get("words", i + 1))
        ),
    )
    is_short = F.col("item_words") < max(shingle_words, STRIDE + 1)
    tokenized_items = (
        benchmark.select("item_id", words.alias("words"))
        .withColumns({"item": F.xxhash64("words"), "item_words": F.size("words")})
        .filter(F.col("item_words") > 0)
    )
    # Edits split the unchanged shingles into runs. The cheapest edit is an insertion, which removes
    # `shingle_words - 1` shingles and adds `shingle_words` new ones.
    n_shingles = F.col("item_words") - shingle_words + 1
    edit_cost = shingle_words - 1 + shingle_words * min_similarity
    max_runs = F.floor(F.round(n_shingles * (1 - min_similarity) / edit_cost, 6)) + 1
    intact_words = (
        F.ceil(F.round(n_shingles * min_similarity / max_runs, 6)) + shingle_words - 1
    )

    n_changed = forgiven_edits * shingle_words
    unedited_run = F.ceil((F.col("item_words") - forgiven_edits) / (forgiven_edits + 1))
    tolerates_edits = (unedited_run >= 2 * STRIDE) & (n_shingles > n_changed)
    relaxed_threshold = F.when(
        tolerates_edits, F.round((n_shingles - n_changed) / (n_shingles + n_changed), 9)
    )
    threshold = F.least(relaxed_threshold, F.lit(min_similarity))
    intact_words = F.least(intact_words, F.when(tolerates_edits, unedited_run))
    items = (
        tokenized_items.filter(~is_short)
        .drop("item_id")
        .distinct()
        .withColumn("window", _max_window_size(F.col("item_words")))
        .withColumn("anchor", _max_window_size(intact_words))
        .checkpoint()
    )
    window_sizes, anchor_sizes, has_short_runs = items.agg(
        F.collect_set("window"),
        F.collect_set("anchor"),
        F.bool_or(intact_words < 2 * STRIDE),
    ).first()
    sizes = sorted({*window_sizes, *anchor_sizes}) or [STRIDE]

    shifted_hashes = F.slice("hashes", F.col("shift") + 1, F.size("hashes"))
    shifted_items = (
        items.select("item", "item_words", "window", "anchor", hashes.alias("hashes"))
        .withColumn("shift", F.explode(F.lit(list(range(STRIDE)))))
        .withColumn("hashes", shifted_hashes)
    )
    size = F.col("size")
    is_fuzzy_window = (size == F.col("window")) & (
        F.col("start") % size < _window_stride(size)
    )
    is_anchor = size == F.col("anchor")
    item_windows = _window_fingerprints(shifted_items, sizes).filter(
        is_fuzzy_window | is_anchor
    )
    block_keys = F.array(
        *(
            F.shiftleft(size * 64 + shift, 16)
            + F.shiftrightunsigned("fingerprint", shift).bitwiseAND(0xFFFF)
            for shift in BLOCK_SHIFTS
        )
    )
    flip_masks = [
        mask
        for mask in range(1 << 16)
        if mask.bit_count() <= radius // len(BLOCK_SHIFTS)
    ]
    index = (
        item_windows.select("*", F.posexplode(block_keys).alias("block", "key"))
        .filter(is_fuzzy_window | (F.col("block") == 0))
        .withColumn(
            "flip",
            F.explode(F.when(is_fuzzy_window, F.lit(flip_masks)).otherwise(F.lit([0]))),
        )
        .select(
            F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
            F.col("fingerprint").alias("wanted"),
            F.when(is_fuzzy_window, radius).otherwise(0).alias("radius"),
            (F.col("start") + F.col("shift")).alias("offset"),
            "item",
            "item_words",
        )
        .checkpoint()
    )
    n_shards = max(1, math.ceil(index.count() / index_rows))

    tokenized_docs = documents.select(
        F.xxhash64("doc_id", "text").alias("row_key"), words.alias("words")
    )
    hashed_docs = tokenized_docs.select("row_key", hashes.alias("hashes"))
    windows = _window_fingerprints(hashed_docs, sizes).filter(
        F.col("start") % _window_stride(size) == 0
    )
    if has_short_runs:
        shifted_docs = hashed_docs.withColumn(
            "shift", F.explode(F.lit(list(range(1, STRIDE))))
        )
        windows = windows.unionByName(
            _window_fingerprints(
                shifted_docs.withColumn("hashes", shifted_hashes), [STRIDE]
            )
            .withColumn("start", F.col("start") + F.col("shift"))
            .drop("shift")
        )
    if n_shards > 1:
        windows = materialize_to_storage(windows, "windows")
    # Anchors must match exactly, so anchor-only sizes need to probe just one block.
    probe_keys = F.slice(
        block_keys, 1, F.when(size.isin(window_sizes), len(BLOCK_SHIFTS)).otherwise(1)
    )
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted")))
    start = F.col("start") - F.col("offset")
    padding = F.ceil(F.round(n_shingles * (1 / threshold - 1), 6)).cast("int")
    hit_span = F.struct(
        "item",
        F.greatest(start, F.lit(0)).alias("start"),
        (start + F.col("item_words")).alias("end"),
        padding.alias("slack"),
    )
    hits = [
        windows.withColumn("key", F.explode_outer(probe_keys))
        .join(
            F.broadcast(
                index.filter(F.pmod(F.hash("item", "offset"), n_shards) == shard)
            ),
            "key",
        )
        .filter(hamming_distance <= F.col("radius"))
        .select("row_key", hit_span.alias("place"))
        .distinct()
        .checkpoint()
        for shard in range(n_shards)
    ]
    hits = reduce(DataFrame.unionByName, hits)
    hits_by_doc = hits.groupBy("row_key").agg(F.collect_set("place").alias("places"))
    if hits.count() <= BROADCAST_PLACES:
        hits_by_doc = F.broadcast(hits_by_doc)

    def extract_region(hit: Column) -> Column:
        region_start = F.greatest(hit.start - hit.slack, F.lit(0))
        return F.struct(
            hit["item"].alias("item"),
            region_start.alias("origin"),
            (hit.start - region_start).alias("hit_start"),
            (F.least(hit.end, F.size("words")) - region_start).alias("hit_end"),
            F.slice(
                "words", region_start + 1, hit.end + hit.slack - region_start
            ).alias("words"),
        )

    regions = (
        documents.select("doc_id", "text")
        .join(hits_by_doc, F.xxhash64("doc_id", "text") == F.col("row_key"))
        .select("doc_id", "places", words.alias("words"))
        .select("doc_id", F.inline_outer(F.transform("places", extract_region)))
        .withColumn("region", F.md5(F.concat_ws(" ", "hit_start", "hit_end", "words")))
        .checkpoint()
    )

    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.slice("words", i, shingle_words)),
    )
    item_shingles = (
        items.select("item", F.explode(shingles).alias("shingle"))
        .groupBy("item", "shingle")
        .agg(F.count("*").alias("in_item"))
        .checkpoint()
    )
    weights = (
        item_shingles.groupBy("shingle")
        .agg((1 / F.count("*")).alias("weight"))
        .checkpoint()
    )
    weight = F.coalesce("weight", F.lit(1.0))
    item_totals = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(F.sum(weight * F.col("in_item")).alias("item_total"))
        .join(items.select("item", threshold.alias("bar")), "item")
        .checkpoint()
    )

    # Deduplicate regions across documents so each is verified once. `known` is the running weight
    # of shingles shared with the item, used to prune passages that can't reach the threshold.
    distinct_regions = regions.drop("doc_id", "origin").distinct().checkpoint()
    region_window = Window.partitionBy("item", "region").orderBy("start")
    start = F.col("start")
    end = F.col("start") + shingle_words
    is_shared = F.col("in_item").isNotNull()
    shared_weight = F.when(is_shared, weight).otherwise(0.0)
    is_start = (is_shared & ~F.lag(is_shared, 1, False).over(region_window)) | (
        start == F.col("hit_start")
    )
    is_end = (is_shared & ~F.lead(is_shared, 1, False).over(region_window)) | (
        end == F.col("hit_end")
    )
    start_bound = F.struct(
        start, (F.col("known") - shared_weight).alias("known_before")
    )
    end_bound = F.struct(end.alias("end"), "known")
    similarity_upper_bound = F.round(
        (F.col("known") - F.col("known_before")) / F.col("item_total"), 9
    )
    passages = (
        distinct_regions.select(
            "*", F.posexplode_outer(shingles).alias("start", "shingle")
        )
        .drop("words")
        .join(item_shingles, ["item", "shingle"], "left")
        .join(weights, "shingle", "left")
        .withColumn("known", F.sum(shared_weight).over(region_window))
        .withColumns(
            {
                "opening": F.when(is_start, start_bound),
                "closing": F.when(is_end, end_bound),
            }
        )
        .groupBy("item", "region")
        .agg(
            F.collect_list("opening").alias("starts"),
            F.collect_list("closing").alias("ends"),
        )
        .join(item_totals, "item")
        .select("item", "region", "item_total", "bar", "ends", F.inline("starts"))
        .select(
            "item",
            "region",
            "item_total",
            "bar",
            "start",
            "known_before",
            F.inline("ends"),
        )
        .filter(similarity_upper_bound >= F.col("bar"))
        .join(distinct_regions, ["item", "region"])
        .withColumn("words", F.slice("words", start + 1, F.col("end") - start))
    )

    passage_cols = ["item", "region", "item_total", "bar", "start", "end"]
    shared_count = F.least("in_passage", F.coalesce("in_item", F.lit(0)))
    union_weight = F.col("item_total") + F.col("passage_total") - F.col("shared")
    best_span = F.min_by(
        F.struct("start", "end"), F.struct(-F.col("similarity"), "start", "end")
    )
    verified = (
        passages.select(*passage_cols, F.explode_outer(shingles).alias("shingle"))
        .groupBy(*passage_cols, "shingle")
        .agg(F.count("*").alias("in_passage"))
        .join(item_shingles, ["item", "shingle"], "left")
        .join(weights, "shingle", "left")
        .groupBy(*passage_cols)
        .agg(
            F.sum(weight * shared_count).alias("shared"),
            F.sum(weight * F.col("in_passage")).alias("passage_total"),
        )
        .withColumn("similarity", F.round(F.col("shared") / union_weight, 9))
        .filter(F.col("similarity") >= F.col("bar"))
        .groupBy("item", "region")
        .agg(best_span.alias("closest"), F.max("similarity").alias("similarity"))
        .checkpoint()
    )
    matches = (
        regions.join(verified, ["item", "region"])
        .join(tokenized_items.select("item", "item_id"), "item")
        .select(
            "doc_id",
            "item_id",
            (F.col("origin") + F.col("closest.start")).alias("start"),
            (F.col("origin") + F.col("closest.end")).alias("end"),
            "similarity",
        )
    )
    texts = documents.select("doc_id", words.alias("words"))
    short_matches = _find_short_passages(
        texts, tokenized_items.filter(is_short), index_rows
    )
    return (
        matches if short_matches is None else matches.unionByName(short_matches)
    ).distinct()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the best-matching passage per item."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    best_span = F.min_by(
        F.struct("start", "end"), F.struct(-F.col("similarity"), "start", "end")
    )
    return (
        find_benchmark_passages(documents, benchmark)
        .groupBy("doc_id", "item_id")
        .agg(best_span.alias("closest"), F.max("similarity").alias("similarity"))
        .select("doc_id", "item_id", "closest.*", "similarity")
    )
