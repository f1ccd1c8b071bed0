"""Exact similarity joins on addresses, using signature-based blocking to avoid a cross join.

Two addresses that reach the cutoff are at most d insertions and deletions apart, where d depends
on their lengths. Partition the alphabet into classes, so that an address has one *subsequence* per
class, made of its characters in that class. Each edit changes one subsequence, so with d + 1
classes at least one is equal on both sides. With half as many classes, one is equal after deleting
a character, and with a third as many, after deleting two. Subsequences and their deletion variants
are therefore signatures, and every matching pair shares one. Allowing more deletions (`cuts`)
makes signatures more selective, but each extra deletion triples their number.

1. Addresses are deduplicated, so an address with a million records is searched once.
2. An equi-join on signatures generates the candidate pairs.
3. The join condition compares character counts, encoded in three bit masks, and rejects nearly all
   false positives before they are materialized as rows.
4. The remaining pairs are scored.

False positives grow with the product of the two sides' sizes, so large inputs are not joined row
by row. They are shuffled using the scheme with the fewest signatures, hot signatures are split
into tiles, and steps 3 and 4 are vectorized per group. A task emits only matching pairs, and only
for the first subsequence they share, so pairs need no deduplication shuffle and can be
pre-aggregated within the task.

A large, exact best-match search doesn't shuffle signatures at all. It tiles the addresses by
length, and each tile computes subsequences locally. With all subsequences of an address available,
it can probe just the rarest, and prune every candidate that can't reach the best score so far.

Unlike a substring, a subsequence spans the whole address, so common suffixes such as "street"
don't become signatures shared by half the directory.

All inputs have an `address` column; null and empty addresses never match. `within` names blocking
columns, such as the ZIP, that must be equal and not null on both sides.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from doorstep.functions.comparison import lcs_lengths, similarity
from doorstep.operators.partitioning import balanced_tile_rows, split_hot_keys
from doorstep.sources.storage import ensure_checkpoint_dir, materialize_to_storage
from doorstep.sources.versioned import VersionedTable

# Common characters of a lower-cased address in descending frequency, so that round-robin
# partitioning gives subsequences of similar length. Affects performance only.
ALPHABET = b" eraltosi1d2nh3u4v05c6wy78b9pmgkf.zjqx#,"

# A character's symbol is its index in the alphabet, looked up by the low byte of its code point.
# Other characters share the remaining indices; these collisions can only add candidates.
NUM_SYMBOLS = 64
BYTE_TO_SYMBOL = bytes(
    (
        ALPHABET.index(byte)
        if byte in ALPHABET
        else len(ALPHABET) + byte % (NUM_SYMBOLS - len(ALPHABET))
    )
    for byte in range(256)
)

CHARACTER_COUNTS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("a", "b", "c", "length")]
)

STORED_SIGNATURES_SCHEMA = (
    "address string, a bigint, b bigint, c bigint, length bigint, signature bigint"
)

# Cost model inputs: the supported deletion counts, and the cost of generating, shuffling and
# sorting one signature, expressed as a number of rejected false positives.
CUTS = (0, 1, 2)
CANDIDATES_PER_SIGNATURE = 100

# An approximate search's recall depends on its deletion count, so it is fixed for all input sizes.
INEXACT_CUTS = 1

# Without deletions, a character expands to about 60 bytes of signatures, or 200 MB per task.
CHARACTERS_PER_TASK = 3_000_000

# The adaptive side expands three times as much, so this limit gives a 54 MB broadcast.
BROADCAST_CHARACTERS = 300_000

# Tiling and the cutoff cascade add passes that pay off only at this many possible pairs. Below
# that, even a signature shared by all addresses would delay a task by less than a minute.
SALT_FROM_PAIRS = 10**9
CASCADE_FROM_PAIRS = 10**12

# A large search with at least this fraction of an index's addresses reads most of its signatures.
FULL_SCAN_FRACTION = 0.05

# Fraction of addresses sampled to detect hot signatures.
CENSUS_SHARE = 0.02

# Approximate ratio of signature collisions to possible pairs, without deletions.
CANDIDATE_FRACTION = 0.1

# Number of length bands per doubling of length. Affects performance only.
BANDS_PER_DOUBLING = 6

# An address is replicated to about a dozen length tiles, so this many fill about one chunk.
TILED_ADDRESSES_PER_TASK = 10_000

# Vectorized comparison is fastest in blocks of about this many pairs, which fit in the CPU cache.
BLOCK_PAIRS = 2**16

# Approximate number of rows a task processes at a time. A larger group is processed whole.
CHUNK_ROWS = 100_000

# Batch size for expanding strings into character arrays.
TEXTS_PER_BATCH = 2_000

# Stricter cutoffs give long, selective subsequences. Trying them first saves an approximate search
# from generating many deletion variants.
CASCADE_CUTOFFS = (95, 90)


def _encode_symbols(text: str) -> bytes:
    return text.encode("utf-32-le")[::4].translate(BYTE_TO_SYMBOL)


def _character_count_arrays(texts: Sequence[str]) -> list[np.ndarray]:
    """Return one array per field of `character_counts`."""
    lengths = np.fromiter(map(len, texts), np.int64)
    bins = np.repeat(np.arange(len(texts)) * NUM_SYMBOLS, lengths)
    bins += np.frombuffer(_encode_symbols("".join(texts)), np.uint8)
    counts = np.bincount(bins, minlength=len(texts) * NUM_SYMBOLS)
    bits = np.array([0, 1, 3, 7, 6, 4], np.uint8)[
        np.arange(counts.max(initial=0) + 1) % 6
    ][counts]
    return [*[np.packbits(bits & bit).view(np.int64) for bit in (1, 2, 4)], lengths]


@F.arrow_udf(CHARACTER_COUNTS_SCHEMA)
def character_counts(texts: pa.Array) -> pa.Array:
    """Return each string's length and its symbol counts, as one bit per symbol in three masks.

    As its count increases, a symbol's bits cycle through 000, 100, 110, 111, 011, 001. Each step
    flips one bit, so the Hamming distance between two strings' masks is a lower bound on their
    edit distance.
    """
    fields = _character_count_arrays(texts.fill_null("").to_pylist())
    return pa.StructArray.from_arrays(fields, names=CHARACTER_COUNTS_SCHEMA.names)


def score_upper_bound(counts: Column, other_counts: Column) -> Column:
    """Return an upper bound on the score of two non-empty strings from their `character_counts`."""
    a, b, c = [
        F.bit_count(counts[mask].bitwiseXOR(other_counts[mask])) for mask in "abc"
    ]
    min_edits = F.greatest(a + b + c, F.abs(counts["length"] - other_counts["length"]))
    total_length = F.greatest(counts["length"] + other_counts["length"], F.lit(1))
    return 100.0 * (total_length - min_edits) / total_length


def _partition_schemes(
    length: int,
    cutoff: int,
    sure_from: int,
    cuts: int,
    adapts: bool,
    downward: bool = False,
) -> list[tuple]:
    """Return (label, symbols to drop, max deletions) per subsequence of a string of this length.

    Both addresses of a pair must be partitioned into the same number of classes. The fixed side
    uses the number for its own length. The adaptive side (`adapts`) uses the number for every
    length it could match, or with `downward`, only for lengths up to its own.
    There are enough classes to guarantee finding any pair that scores at least `sure_from`.
    """

    def get_num_classes(size: int) -> int:
        # Rounding up to an odd number of edits lets more lengths share a class count.
        edits = size * (200 - 2 * sure_from) // sure_from | (cuts == 0)
        num_classes = edits // (cuts + 1) + 1
        # There can't be more classes than symbols; larger values only identify a length band.
        return (
            num_classes
            if num_classes <= NUM_SYMBOLS
            else NUM_SYMBOLS + 1 + int(2 * math.log2(size))
        )

    max_edits = {get_num_classes(length): get_num_classes(length) * (cuts + 1)}
    if adapts:
        max_edits = {}
        min_length = length * cutoff / (200 - cutoff)
        max_length = length * (200 - cutoff) / cutoff
        for other_length in range(
            math.ceil(min_length), int(length if downward else max_length) + 1
        ):
            total_length, num_classes = length + other_length, get_num_classes(
                other_length
            )
            edits = total_length - 2 * math.ceil(total_length * cutoff / 200)
            max_edits[num_classes] = max(edits, max_edits.get(num_classes, 0))

    schemes = []
    for num_classes, edits in max_edits.items():
        if num_classes > NUM_SYMBOLS:
            # Strings of hundreds of characters may differ in every symbol. Only the empty
            # subsequence is guaranteed to match, so they are paired with their whole length band
            # and pruned by the bounds in the join condition.
            schemes.append((bytes([num_classes]), bytes(range(NUM_SYMBOLS)), 0))
            continue
        # It takes n + 1 edits to break a subsequence match that allows n deletions. The adaptive
        # side generates only enough subsequences and deletions to cover the edit budget.
        for class_idx in range(min(num_classes, edits + 1)):
            dropped = bytes(
                symbol
                for symbol in range(NUM_SYMBOLS)
                if symbol % num_classes != class_idx
            )
            max_deletions = min((edits - class_idx) // num_classes, cuts)
            schemes.append((bytes([num_classes, class_idx]), dropped, max_deletions))
    return schemes


def _generate_signatures(
    addresses: DataFrame,
    within: Sequence[str],
    cutoff: int,
    sure_from: int,
    cuts: int,
    adapts: bool,
    downward: bool = False,
) -> DataFrame:
    """Return one row per address and signature, with the address's `character_counts` fields.

    The two bytes of `label` hold the number of classes and the subsequence's class index.
    """

    # Higher-order array functions would also work, but are slower: Spark interprets their lambdas.
    @F.arrow_udf(ArrayType(BinaryType()))
    def extract_subsequences(texts: pa.Array) -> pa.Array:
        addresses = [_encode_symbols(text) for text in texts.to_pylist()]
        schemes_by_length = {
            size: _partition_schemes(size, cutoff, sure_from, cuts, adapts, downward)
            for size in set(map(len, addresses))
        }
        result = [[] for _ in addresses]
        for address, signatures in zip(addresses, result):
            for label, dropped, max_deletions in schemes_by_length[len(address)]:
                variants = {address.translate(None, dropped)}
                for deletions in range(max_deletions + 1):
                    if deletions:
                        variants = {
                            s[:i] + s[i + 1 :] for s in variants for i in range(len(s))
                        }
                    # Tag with the fixed side's deletion count to cap the total across both sides.
                    for fixed_deletions in (
                        range(max_deletions - deletions + 1) if adapts else [deletions]
                    ):
                        tag = b"%b%d" % (label, fixed_deletions)
                        signatures += [tag + variant for variant in variants]
        return pa.array(result, pa.list_(pa.binary()))

    return (
        addresses.withColumns(
            {
                "counts": character_counts("address"),
                "strands": extract_subsequences("address"),
            }
        )
        .select(
            *addresses.columns,
            "counts.*",
            F.explode_outer("strands").alias("signature"),
        )
        .withColumn(
            "label", F.conv(F.hex(F.substring("signature", 1, 2)), 16, 10).cast("int")
        )
        .withColumn("signature", F.xxhash64(*within, "signature"))
    )


def _collect_address_stats(addresses: DataFrame, within: Sequence[str]) -> Row:
    """Count the `left` and `right` addresses, their `characters` and their possible `pairs`.

    On the adaptive side, an address's signature count is quadratic in its length. `left_excess` is
    the sum of squared lengths on the left minus that on the right.
    """
    on_left = F.col("on_left").cast("long")
    on_right = F.col("on_right").cast("long")
    length = F.length("address")
    block_stats = addresses.groupBy(*within).agg(
        F.count_if("on_left").alias("left"),
        F.count_if("on_right").alias("right"),
        F.sum((on_left + on_right) * length).alias("characters"),
        F.sum((on_left - on_right) * length * length).alias("left_excess"),
    )
    stat_cols = ("left", "right", "characters", "left_excess", "pairs")
    stats = block_stats.withColumn(
        "pairs", F.col("left").cast("double") * F.col("right")
    ).agg(*[F.sum(name).alias(name) for name in stat_cols])
    return stats.fillna(0).first()


def _choose_num_cuts(stats: Row, cutoff: int) -> int:
    """Choose the deletion count that minimizes the cost of signatures plus false positives.

    Signatures grow linearly with the input, while false positives grow faster. The coefficients
    were measured on US addresses and affect only performance in an exact search. Large inputs use
    cheap vectorized comparisons, so they always take the scheme with the fewest signatures.
    """
    if stats.pairs >= SALT_FROM_PAIRS:
        return min(CUTS)

    def estimate_cost(cuts: int) -> float:
        subsequence_length = (cuts + 1) * cutoff / max(200 - 2 * cutoff, 1)
        num_candidates = stats.pairs * 0.45**subsequence_length * 2.1**cuts
        num_signatures = (stats.left + stats.right) * 16 * 3**cuts
        return num_candidates + num_signatures * CANDIDATES_PER_SIGNATURE

    return min(CUTS, key=estimate_cost)


def _join_and_score_pairs(
    left: DataFrame,
    right: DataFrame,
    within: Sequence[str],
    cutoff: int,
    tasks: int,
    downward: bool = False,
) -> DataFrame:
    """Join both sides on signature and score the pairs that pass the character count filter."""
    right = right.toDF(*[f"matched_{name}" for name in right.columns])
    counts, matched_counts = [
        F.struct(
            *[
                F.col(prefix + name).alias(name)
                for name in CHARACTER_COUNTS_SCHEMA.names
            ]
        )
        for prefix in ("", "matched_")
    ]
    conditions = [
        F.col(name) == F.col(f"matched_{name}") for name in ("signature", *within)
    ]
    # One mask alone rejects 90% of candidates, at a fraction of the cost of the full bound.
    max_edits = F.col("length") * (200.0 - 2 * cutoff) / cutoff
    conditions.append(
        F.bit_count(F.col("a").bitwiseXOR(F.col("matched_a"))) <= F.col("most_edits")
    )
    conditions.append(score_upper_bound(counts, matched_counts) >= cutoff)
    if downward:
        length_diff = F.col("length") - F.col("matched_length")
        sorts_after = F.col("address") > F.col("matched_address")
        conditions.append((length_diff > 0) | (length_diff == 0) & sorts_after)
    return (
        left.withColumn("most_edits", max_edits.cast("int"))
        .join(right, conditions)
        .select(*within, "address", "matched_address")
        .repartition(tasks, *within, "address", "matched_address")
        .distinct()
        .withColumn("match_score", similarity("address", "matched_address"))
        .filter(F.col("match_score") >= cutoff)
    )


def _iter_signature_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `signature` into chunks that never split a signature group."""
    buffered, num_rows = [], 0
    for batch in batches:
        signatures = batch["signature"].to_numpy()
        num_rows += len(batch)
        split_idx = (
            np.searchsorted(signatures, signatures[-1]) if num_rows >= CHUNK_ROWS else 0
        )
        if split_idx:
            yield pa.Table.from_batches([*buffered, batch[:split_idx]]).combine_chunks()
            buffered, num_rows = [], len(batch) - split_idx
        buffered.append(batch[split_idx:])
    if num_rows:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for sparse flags, skipping false values eight at a time."""
    packed = np.packbits(flags)
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return nonzero_bytes[bits >> 3] * 8 + (bits & 7)


def _character_masks(
    texts: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the three `character_counts` masks, a single XOR-folded mask, and the lengths."""
    batches = np.split(texts, range(TEXTS_PER_BATCH, len(texts), TEXTS_PER_BATCH))
    batch_counts = [_character_count_arrays(batch.tolist()) for batch in batches]
    *masks, lengths = [np.concatenate(field) for field in zip(*batch_counts)]
    a, b, c = [mask.view(np.uint64) for mask in masks]
    # XOR the most frequent symbols' extra bits onto the rarest ones. An edit still flips one bit.
    return [a, b, c], a ^ (b << 40) ^ (c << 32), lengths


def _max_edits(
    lengths: np.ndarray, max_lengths: np.ndarray, cutoff: int | np.ndarray
) -> np.ndarray:
    """Return the maximum edit distance from each string to a match of at most `max_lengths`."""
    max_lengths = np.minimum(max_lengths, lengths * (200 - cutoff) // cutoff)
    return (lengths + max_lengths) * (100 - cutoff) // 100


def _find_candidates_by_mask(
    signatures: np.ndarray,
    on_right: np.ndarray,
    masks: np.ndarray,
    lengths: np.ndarray,
    cutoff: int | np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left and right row indices that share a signature and pass the Hamming distance filter.

    Rows must be sorted by signature, side and length. Each left row appears in at most one batch.
    """
    starts = np.flatnonzero(np.r_[True, signatures[1:] != signatures[:-1]])
    ends = np.r_[starts[1:], len(signatures)]
    splits = ends - np.add.reduceat(on_right.astype(np.int64), starts)
    groups = np.stack([starts, splits, ends], axis=1)[
        (starts < splits) & (splits < ends)
    ]
    max_lengths = np.repeat(lengths[ends - 1], ends - starts)
    max_distances = np.minimum(_max_edits(lengths, max_lengths, cutoff), 64).astype(
        np.uint8
    )

    left_indices, right_indices, num_pairs = [], [], 0
    for start, split, end in groups.tolist():
        block_rows = BLOCK_PAIRS // (end - split) + 1
        for block_start in range(start, split, block_rows):
            rows = slice(block_start, min(block_start + block_rows, split))
            distances = np.bitwise_count(masks[rows, None] ^ masks[split:end])
            candidates = _sparse_flatnonzero(distances <= max_distances[rows, None])
            if len(candidates):
                row, column = np.divmod(candidates, end - split)
                left_indices.append(row + block_start)
                right_indices.append(column + split)
                num_pairs += len(candidates)
            if num_pairs >= BLOCK_PAIRS:
                yield np.concatenate(left_indices), np.concatenate(right_indices)
                left_indices, right_indices, num_pairs = [], [], 0
    if num_pairs:
        yield np.concatenate(left_indices), np.concatenate(right_indices)


def _top_k_indices(rows: np.ndarray, scores: np.ndarray, best: int) -> np.ndarray:
    """Return the indices of the top `best` pairs by score for each row, including ties."""
    order = np.lexsort((-scores, rows))
    rows, scores = rows[order], scores[order]
    starts, ends = [np.searchsorted(rows, rows, side) for side in ("left", "right")]
    return order[scores >= scores[np.minimum(starts + best, ends) - 1]]


def _subsequence_hashes(texts: np.ndarray, num_classes: np.ndarray) -> np.ndarray:
    """Return 64-bit subsequence hashes, with one row per string and one column per class."""
    lengths = np.fromiter(map(len, texts), np.int64)
    width = int(num_classes.max())
    symbols = np.frombuffer(_encode_symbols("".join(texts)), np.uint8)
    bins = np.repeat(
        np.arange(len(texts)) * width, lengths
    ) + symbols % num_classes.repeat(lengths)
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    starts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    positions = np.arange(len(bins)) - starts.repeat(np.diff(starts, append=len(bins)))
    powers = np.cumprod(np.full(positions.max() + 1, NUM_SYMBOLS + 3, np.uint64))
    hashes = np.zeros(len(texts) * width, np.uint64)
    hashes[bins[starts]] = np.add.reduceat(
        (symbols[order] + 1) * powers[positions], starts
    )
    return hashes.reshape(len(texts), width)


def _is_first_collision(
    texts: np.ndarray, labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag the pairs that share no subsequence in an earlier class. Assumes no deletions."""
    num_classes, class_idx = np.divmod(labels[left], 256)
    is_first = (class_idx == 0) | (num_classes > NUM_SYMBOLS)
    to_check = np.flatnonzero(~is_first)
    if len(to_check):
        pair_rows = np.r_[left[to_check], right[to_check]]
        rows, first_indices, inverse = np.unique(
            pair_rows, return_index=True, return_inverse=True
        )
        hashes = _subsequence_hashes(
            texts[rows], np.tile(num_classes[to_check], 2)[first_indices]
        )
        left_idx, right_idx = np.split(inverse, 2)
        is_first[to_check] = (hashes[left_idx] == hashes[right_idx]).argmax(
            axis=1
        ) == class_idx[to_check]
    return is_first


def _filter_shared_signatures(chunk: pa.Table) -> pa.Table:
    """Keep the rows whose signature appears on both sides."""
    signatures = chunk["signature"].to_numpy()
    on_right = chunk["label"].to_numpy() < 0
    starts = np.flatnonzero(np.r_[True, signatures[1:] != signatures[:-1]])
    sizes = np.diff(starts, append=len(signatures))
    return chunk.filter(
        (~on_right[starts] & on_right[starts + sizes - 1]).repeat(sizes)
    )


def _match_signature_groups(
    chunk: pa.Table,
    within: Sequence[str],
    cutoff: int,
    cuts: int,
    downward: bool = False,
    best: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left indices, right indices and scores for the matches in complete signature groups."""
    texts = chunk["address"].to_numpy()
    masks, folded_masks, lengths = _character_masks(texts)
    signatures = chunk["signature"].to_numpy()
    labels = chunk["label"].to_numpy()

    for left, right in _find_candidates_by_mask(
        signatures, labels < 0, folded_masks, lengths, cutoff
    ):
        edits = sum(np.bitwise_count(mask[left] ^ mask[right]) for mask in masks)
        total_length = lengths[left] + lengths[right]
        length_diff = lengths[left] - lengths[right]
        may_match = (
            100 * (total_length - np.maximum(edits, np.abs(length_diff)))
            >= cutoff * total_length
        )
        left, right, total_length = (
            left[may_match],
            right[may_match],
            total_length[may_match],
        )
        scores = (
            200.0 * lcs_lengths(texts[left], texts[right], total_length) / total_length
        )
        is_match = scores >= cutoff
        for name in within:
            is_match &= pc.equal(
                chunk[name].take(left), chunk[name].take(right)
            ).to_numpy()
        if downward:
            length_diff = length_diff[may_match]
            is_match &= (length_diff > 0) | (length_diff == 0) & (
                texts[left] > texts[right]
            )
        match_idx = np.flatnonzero(is_match)
        if best:
            match_idx = match_idx[
                _top_k_indices(left[match_idx], scores[match_idx], best)
            ]
        if cuts == 0:
            match_idx = match_idx[
                _is_first_collision(texts, labels, left[match_idx], right[match_idx])
            ]
        yield left[match_idx], right[match_idx], scores[match_idx]


def _aggregate_group_matches(chunk: pa.Table, cutoff: int) -> pa.Table:
    """Return the best match and total match `weight` for each matched right row in the chunk."""
    left_indices = np.flatnonzero(chunk["label"].to_numpy() >= 0)
    sort_keys = [("rank", "ascending"), ("address", "ascending")]
    ranks = np.zeros(len(chunk), np.int64)
    rank_order = pc.sort_indices(
        chunk.take(left_indices), sort_keys, null_placement="at_start"
    ).to_numpy()
    ranks[left_indices[rank_order]] = np.arange(len(left_indices))
    weights = chunk["weight"].fill_null(0).to_numpy()
    total_weights, best_left = np.zeros((2, len(chunk)), np.int64)
    best_scores = np.zeros(len(chunk))

    for left, right, scores in _match_signature_groups(chunk, (), cutoff, cuts=0):
        np.add.at(total_weights, right, weights[left])
        score_order = np.lexsort((ranks[left], -scores))
        best = score_order[np.unique(right[score_order], return_index=True)[1]]
        left = left[best]
        right = right[best]
        scores = scores[best]
        has_lower_rank = ranks[left] < ranks[best_left[right]]
        is_better = (scores > best_scores[right]) | (
            scores == best_scores[right]
        ) & has_lower_rank
        best_left[right[is_better]], best_scores[right[is_better]] = (
            left[is_better],
            scores[is_better],
        )

    matched = np.flatnonzero(best_scores)
    return (
        chunk.select(["address", "rank"])
        .take(best_left[matched])
        .append_column("weight", pa.array(total_weights[matched]))
        .append_column("matched_address", chunk["address"].take(matched))
        .append_column("match_score", pa.array(best_scores[matched]))
    )


def _build_pair_table(
    chunk: pa.Table,
    within: Sequence[str],
    left: np.ndarray,
    right: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    """Build a table of scored pairs from left and right row indices into the chunk."""
    pairs = chunk.select([*within, "address"]).take(left)
    pairs = pairs.append_column("matched_address", chunk["address"].take(right))
    return pairs.append_column("match_score", pa.array(scores))


def _select_rarest_subsequences(
    texts: np.ndarray, on_right: np.ndarray, edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's subsequence hashes and a mask of those selected as join keys.

    At least one of any n + 1 subsequences is unchanged by n edits, so a left string uses the n + 1
    that are rarest on the right. A right string uses all. Hash collisions only add candidates.
    """
    num_classes = int(edits[~on_right].max()) + 1
    if num_classes > len(ALPHABET):
        return np.zeros((len(texts), 1), np.uint16), np.ones((len(texts), 1), bool)
    slices = [
        slice(i, i + TEXTS_PER_BATCH) for i in range(0, len(texts), TEXTS_PER_BATCH)
    ]
    hashes = np.empty((len(texts), num_classes), np.uint16)
    for rows in slices:
        hashes[rows] = (
            _subsequence_hashes(texts[rows], np.full(len(texts[rows]), num_classes))
            % 65_521
        )
    counts = np.stack(
        [np.bincount(column[on_right], minlength=2**16) for column in hashes.T]
    )
    selected = np.empty(hashes.shape, bool)
    for rows in slices:
        frequency_ranks = (
            counts[np.arange(num_classes), hashes[rows]].argsort().argsort()
        )
        selected[rows] = (frequency_ranks <= edits[rows, None]) | on_right[rows, None]
    return hashes, selected


def _best_pairs_in_band(
    tiles: pa.Table, within: Sequence[str], cutoff: int
) -> pa.Table:
    """Return each left row's best pairs, including ties, from complete tiles of one length band."""
    texts = tiles["address"].to_numpy()
    on_right = tiles["label"].to_numpy() < 0
    masks, folded_masks, lengths = _character_masks(texts)
    signatures = tiles["signature"].to_numpy()
    ends = np.searchsorted(signatures, signatures, "right")
    hashes, selected = _select_rarest_subsequences(
        texts, on_right, _max_edits(lengths, lengths[ends - 1], cutoff)
    )
    best_scores = np.full(len(texts), float(cutoff))

    def score_and_keep_best(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total_length = lengths[left] + lengths[right]
        scores = (
            200.0 * lcs_lengths(texts[left], texts[right], total_length) / total_length
        )
        for name in within:
            scores *= pc.equal(
                tiles[name].take(left), tiles[name].take(right)
            ).to_numpy()
        np.maximum.at(best_scores, left, scores)
        is_best = scores == best_scores[left]
        return left[is_best], right[is_best], scores[is_best]

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for class_idx in range(hashes.shape[1]):
        rows, join_keys = (
            np.flatnonzero(selected[:, class_idx]),
            ends << 16 | hashes[:, class_idx],
        )
        rows = rows[np.argsort(join_keys[rows], kind="stable")]
        fields = (
            join_keys,
            on_right,
            folded_masks,
            lengths,
            best_scores.astype(np.int64),
        )
        for left_idx, right_idx in _find_candidates_by_mask(
            *[field[rows] for field in fields]
        ):
            left, right = rows[left_idx], rows[right_idx]
            edits = sum(np.bitwise_count(mask[left] ^ mask[right]) for mask in masks)
            total_length, length_diff = (
                lengths[left] + lengths[right],
                lengths[left] - lengths[right],
            )
            upper_bounds = (
                100.0
                * (total_length - np.maximum(edits, np.abs(length_diff)))
                / total_length
            )
            candidates = np.flatnonzero(upper_bounds >= best_scores[left])
            left, right = left[candidates], right[candidates]
            is_new = ((hashes[left] == hashes[right]) & selected[left]).argmax(
                axis=1
            ) == class_idx
            matches.append(score_and_keep_best(left[is_new], right[is_new]))
        left, right, scores = map(np.concatenate, zip(*matches))
        is_best = scores == best_scores[left]
        matches = [(left[is_best], right[is_best], scores[is_best])]
    return _build_pair_table(tiles, within, *matches[0])


def _apply_by_signature(
    left: DataFrame,
    right: DataFrame,
    samples: Sequence[DataFrame],
    estimated_candidates: float,
    tasks: int,
    match_chunk: Callable[[pa.Table], Iterator[pa.Table]],
) -> DataFrame:
    """Partition both sides by signature and apply `match_chunk` to produce scored pairs.

    Hot signatures, detected from the two sides' `samples`, are split into tiles. Right rows get a
    negative `label`. The output has the remaining columns of `left`, plus `matched_address` and
    `match_score`.
    """
    spark = left.sparkSession
    left_sample, right_sample = [sample.select("signature") for sample in samples]
    row_estimates = left_sample.withColumn(
        "left_rows", F.lit(1 / CENSUS_SHARE)
    ).unionByName(
        right_sample.withColumn("right_rows", F.lit(1 / CENSUS_SHARE)),
        allowMissingColumns=True,
    )
    match_cols = {"matched_address": F.col("address"), "match_score": F.lit(0.0)}
    left = left.drop(*CHARACTER_COUNTS_SCHEMA.names)
    right = right.drop(*CHARACTER_COUNTS_SCHEMA.names)
    output_schema = (
        left.drop("signature", "label").withColumns(match_cols).schema.toNullable()
    )
    sides = split_hot_keys(
        left,
        right.withColumn("label", F.lit(-1)),
        "signature",
        row_estimates,
        spread=False,
        tile_rows=balanced_tile_rows(spark, estimated_candidates),
    )
    salted_key = F.xxhash64("signature", "tile")
    left, right = [
        side.withColumn("signature", salted_key).drop("tile") for side in sides
    ]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in filter(
            len, map(_filter_shared_signatures, _iter_signature_chunks(batches))
        ):
            for matches in match_chunk(chunk):
                yield from matches.to_batches()

    return (
        left.unionByName(right, allowMissingColumns=True)
        .repartition(max(tasks, 4 * spark.sparkContext.defaultParallelism), "signature")
        .sortWithinPartitions("signature", F.col("label") < 0, F.length("address"))
        .mapInArrow(match_partition, output_schema)
    )


def _grouped_pairs(
    left: DataFrame,
    right: DataFrame,
    samples: Sequence[DataFrame],
    within: Sequence[str],
    cutoff: int,
    cuts: int,
    possible_pairs: float,
    tasks: int,
    downward: bool = False,
    best: int | None = None,
) -> DataFrame:
    """Match large inputs like `_join_and_score_pairs`, without shuffling masks or rejected pairs.

    With `best`, each tile keeps only that many top-scoring pairs per left address, including ties.
    """
    keys = [*within, "address"]

    def match_chunk(chunk: pa.Table) -> Iterator[pa.Table]:
        for matches in _match_signature_groups(
            chunk, within, cutoff, cuts, downward, best
        ):
            yield _build_pair_table(chunk, within, *matches)

    pairs = _apply_by_signature(
        left, right, samples, possible_pairs * CANDIDATE_FRACTION, tasks, match_chunk
    )
    # A pair can collide on several deletion variants, so it needs deduplicating.
    return pairs.repartition(tasks, *keys).distinct() if cuts else pairs


def _search_pairs(
    addresses: DataFrame,
    stats: Row,
    within: Sequence[str],
    cutoff: int,
    sure_from: int,
    downward: bool = False,
    best: int | None = None,
) -> DataFrame:
    """Find the pairs of an `on_left` and an `on_right` address that reach the cutoff.

    With `downward`, an address matches only those that sort before it by length, then text. With
    `best`, pairs outside the top `best` for their left address may be omitted.
    """
    is_exact = sure_from <= cutoff
    cuts = _choose_num_cuts(stats, cutoff) if is_exact else INEXACT_CUTS
    # The adaptive side needs several times the signatures, so an exact search picks the cheaper one.
    left_adapts = is_exact and stats.left_excess <= 0
    # Spark can't anticipate the signature explosion when it sizes tasks or picks a side to
    # broadcast, hence the explicit repartitioning and the merge hint.
    parallelism = addresses.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallelism, stats.characters * 3**cuts // CHARACTERS_PER_TASK)
    keys = [*within, "address"]
    left_rows, right_rows = [
        addresses.filter(F.col(side) & F.lit(stats.pairs > 0)).select(*keys)
        for side in ("on_left", "on_right")
    ]
    left_args = (within, cutoff, sure_from, cuts, left_adapts, downward)
    right_args = (within, cutoff, sure_from, cuts, not left_adapts)
    left = _generate_signatures(left_rows.repartition(tasks, *keys), *left_args)
    right = _generate_signatures(right_rows.repartition(tasks, *keys), *right_args)

    if stats.pairs >= SALT_FROM_PAIRS:
        left_sample = _generate_signatures(
            left_rows.sample(CENSUS_SHARE, seed=0), *left_args
        )
        right_sample = _generate_signatures(
            right_rows.sample(CENSUS_SHARE, seed=0), *right_args
        )
        samples = left_sample, right_sample
        return _grouped_pairs(
            left,
            right,
            samples,
            within,
            cutoff,
            cuts,
            stats.pairs,
            tasks,
            downward,
            best,
        )

    left, right = [
        side.repartition(tasks, "signature", *within) for side in (left, right)
    ]
    return _join_and_score_pairs(
        left.hint("merge"), right, within, cutoff, tasks, downward
    )


def _assign_length_bands(
    addresses: DataFrame, within: Sequence[str], cutoff: int, adapts: bool
) -> DataFrame:
    """Assign each address to its length band, or with `adapts`, to every band it could match.

    Returns one row per address and band. `label` holds the band, and `signature` is a hash of the
    band and the `within` columns.
    """
    length = F.length("address").cast("long")
    match_lengths = F.ceil(length * cutoff / (200 - cutoff)), F.floor(
        length * (200 - cutoff) / cutoff
    )
    bounds = match_lengths if adapts else (length, length)
    bands = F.sequence(
        *[(F.log2(bound) * BANDS_PER_DOUBLING).cast("int") for bound in bounds]
    )
    banded = addresses.withColumn("label", F.explode(bands))
    return banded.withColumn("signature", F.xxhash64(*within, "label"))


def _tiled_best_pairs(
    addresses: DataFrame, stats: Row, within: Sequence[str], cutoff: int
) -> DataFrame:
    """Find the best pairs for each `on_left` address, including ties, by tiling on length."""
    keys = [*within, "address"]
    parallelism = addresses.sparkSession.sparkContext.defaultParallelism
    sides, samples = [], []
    for side, adapts in (("on_left", True), ("on_right", False)):
        rows = addresses.filter(F.col(side)).select(*keys)
        # Repartition first: tiling replicates rows, so a few large partitions would spill.
        repartitioned = rows.repartition(
            max(parallelism, stats.characters // CHARACTERS_PER_TASK), *keys
        )
        sides.append(_assign_length_bands(repartitioned, within, cutoff, adapts))
        samples.append(
            _assign_length_bands(
                rows.sample(CENSUS_SHARE, seed=0), within, cutoff, adapts
            )
        )

    def find_best_pairs(chunk: pa.Table) -> Iterator[pa.Table]:
        signatures = chunk["signature"].to_numpy()
        bands = chunk["label"].to_numpy()[np.searchsorted(signatures, signatures)]
        for band in np.unique(bands):
            yield _best_pairs_in_band(chunk.filter(bands == band), within, cutoff)

    tasks = (stats.left + stats.right) // TILED_ADDRESSES_PER_TASK
    score_window = Window.partitionBy(*keys).orderBy(F.desc("match_score"))
    return (
        _apply_by_signature(*sides, samples, stats.pairs, tasks, find_best_pairs)
        .withColumn("score_rank", F.rank().over(score_window))
        .filter(F.col("score_rank") == 1)
        .drop("score_rank")
    )


def _distinct_addresses(
    left: DataFrame, right: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Deduplicate addresses, flagging their sides and keeping the minimum right row as `entry`."""
    ensure_checkpoint_dir(left.sparkSession)
    keys = [*within, "address"]
    value_cols = [name for name in right.columns if name not in keys]
    entry = F.struct(*value_cols) if value_cols else F.lit(True)
    return (
        left.select(*keys, F.lit(True).alias("on_left"))
        .unionByName(
            right.select(*keys, entry.alias("entry")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg((F.count("on_left") > 0).alias("on_left"), F.min("entry").alias("entry"))
        .withColumn("on_right", F.col("entry").isNotNull())
        .checkpoint()
        .dropna(subset=keys)
        .filter(F.col("address") != "")
    )


def _best_match_candidates(
    addresses: DataFrame, within: Sequence[str], cutoff: int, sure_from: int
) -> DataFrame:
    """Return pairs that reach the cutoff, including all best matches for each left address.

    If an address matches at a stricter cutoff, that search already finds its best match and all
    ties. An address present on both sides is an exact match and skips the search entirely.
    """
    pairs = addresses.filter(F.col("on_left") & F.col("on_right")).select(
        *within,
        "address",
        F.col("address").alias("matched_address"),
        F.lit(100.0).alias("match_score"),
    )
    addresses = addresses.withColumn("on_left", F.col("on_left") & ~F.col("on_right"))
    stats = _collect_address_stats(addresses, within)
    if sure_from <= cutoff and stats.pairs >= SALT_FROM_PAIRS:
        return pairs.unionByName(_tiled_best_pairs(addresses, stats, within, cutoff))

    for stage_cutoff in CASCADE_CUTOFFS:
        if stage_cutoff > sure_from and stats.pairs >= CASCADE_FROM_PAIRS:
            stage_pairs = _search_pairs(
                addresses, stats, within, stage_cutoff, stage_cutoff, best=1
            ).checkpoint()
            pairs = pairs.unionByName(stage_pairs)
            matched = stage_pairs.select(
                *within, "address", F.lit(True).alias("settled")
            ).distinct()
            is_unmatched = F.col("on_left") & F.col("settled").isNull()
            addresses = (
                addresses.join(matched, [*within, "address"], "left")
                .select(*within, "address", is_unmatched.alias("on_left"), "on_right")
                .checkpoint()
            )
            stats = _collect_address_stats(addresses, within)
    return pairs.unionByName(
        _search_pairs(addresses, stats, within, cutoff, sure_from, best=1)
    )


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    cutoff: int,
    within: Sequence[str] = (),
    best: int | None = None,
) -> DataFrame:
    """Return every distinct pair of a left and a right address that reaches the cutoff.

    The output has the `within` columns, `address`, `matched_address` and `match_score`. With
    `best`, it has the top `best` pairs per left address, including ties, and possibly others.
    """
    addresses = _distinct_addresses(left, right.select(*within, "address"), within)
    return _search_pairs(
        addresses,
        _collect_address_stats(addresses, within),
        within,
        cutoff,
        cutoff,
        best=best,
    )


def similarity_self_join(
    rows: DataFrame, cutoff: int, within: Sequence[str] = ()
) -> DataFrame:
    """Run `similar_pairs` as a self-join, returning each pair of different addresses once."""
    ensure_checkpoint_dir(rows.sparkSession)
    addresses = (
        rows.select(*within, "address")
        .dropna()
        .filter(F.col("address") != "")
        .distinct()
        .withColumns({"on_left": F.lit(True), "on_right": F.lit(True)})
        .checkpoint()
    )
    return _search_pairs(
        addresses,
        _collect_address_stats(addresses, within),
        within,
        cutoff,
        cutoff,
        downward=True,
    )


def closest_pairs(
    left: DataFrame, right: DataFrame, cutoff: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-scoring `similar_pairs` for each left address, including ties."""
    keys = [*within, "address"]
    addresses = _distinct_addresses(left, right.select(*keys), within)
    pairs = _best_match_candidates(addresses, within, cutoff, cutoff).checkpoint()
    best_scores = pairs.groupBy(*keys).agg(F.max("match_score").alias("match_score"))
    return pairs.join(best_scores, [*keys, "match_score"], "left_semi")


def _select_best_matches(
    pairs: DataFrame, entries: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Select the best pair for each address, with the `entry` fields, which also break ties."""
    sort_key = F.struct(
        (-F.col("match_score")).alias("deficit"), "entry", "matched_address"
    )
    return (
        pairs.join(entries, [*within, "matched_address"])
        .groupBy(*within, "address")
        .agg(F.min(sort_key).alias("best"), F.max("match_score").alias("match_score"))
        .select(
            *within, "address", "best.matched_address", "match_score", "best.entry.*"
        )
        .checkpoint()
    )


def best_matches(
    left: DataFrame,
    right: DataFrame,
    cutoff: int,
    within: Sequence[str] = (),
    sure_from: int | None = None,
) -> DataFrame:
    """Return the best right row at or above the cutoff, if any, for each distinct left address.

    The output has the columns of `similar_pairs` followed by the matched row's other columns. Ties
    are broken by those columns in ascending order, so put the tie-breaker first in `right`.
    The result is checkpointed and cheap to reuse.

    Setting `sure_from` above the cutoff trades recall for speed by using that score's more
    selective signatures. A lower-scoring pair is then missed if its edits break every subsequence
    match. This depends only on the two addresses, not on the size of the input.
    """
    addresses = _distinct_addresses(left, right, within)
    entries = addresses.filter(F.col("on_right")).select(
        *within, F.col("address").alias("matched_address"), "entry"
    )
    return _select_best_matches(
        _best_match_candidates(addresses, within, cutoff, sure_from or cutoff),
        entries,
        within,
    )


class AddressIndex:
    """A persistent address index at `path`, with precomputed signatures for repeated searches.

    `entries` has one row per address, with the columns of the DDL string `schema`. Signatures are
    stored in a second table, bucketed by signature, so a search reads only the buckets it needs.
    They are written first and read as of the entries' version, so writing the entries commits both.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, cutoff: int
    ) -> None:
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.path = path
        self.cutoff = cutoff
        self.entries = VersionedTable(spark, f"{path}/entries", ["address"], schema)

    def _signature_table(self, state: dict) -> VersionedTable:
        table_path = f"{self.path}/signatures-{state['since']}"
        keys = ["signature", "address"]
        return VersionedTable(
            self.spark, table_path, keys, STORED_SIGNATURES_SCHEMA, place=["signature"]
        )

    def _tasks(self, characters: int, cuts: int) -> int:
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(parallelism, characters * 3**cuts // CHARACTERS_PER_TASK)

    def refresh(self, load_source: Callable[[], DataFrame], stamp: str) -> None:
        """Sync the index with a source that has one row per address.

        If the stamp and cutoff are unchanged, `load_source` is never called. Otherwise signatures
        are computed only for inserted and deleted addresses, unless a new cutoff or index size
        requires a full rebuild.
        """
        prev_state = self.entries.note()
        if (prev_state.get("stamp"), prev_state.get("cutoff")) == (stamp, self.cutoff):
            return
        version = self.entries.next_version()
        source = load_source().filter(F.col("address") != "").checkpoint()
        count, characters = (
            source.agg(F.count("*"), F.sum(F.length("address"))).fillna(0).first()
        )
        # Over its lifetime, an index is queried for about as many addresses as it contains.
        cuts = _choose_num_cuts(
            Row(left=count, right=count, pairs=float(count) ** 2), self.cutoff
        )
        is_incremental = (prev_state.get("cutoff"), prev_state.get("cuts")) == (
            self.cutoff,
            cuts,
        )
        state = {
            "stamp": stamp,
            "cutoff": self.cutoff,
            "cuts": cuts,
            "addresses": count,
        }
        state |= {
            "characters": characters,
            "since": prev_state["since"] if is_incremental else version,
        }

        tasks = self._tasks(characters, cuts)

        def build_signatures(addresses: DataFrame, is_deleted: bool) -> DataFrame:
            repartitioned = addresses.select("address").repartition(tasks, "address")
            signatures = _generate_signatures(
                repartitioned, (), self.cutoff, self.cutoff, cuts, adapts=False
            )
            return signatures.withColumn("is_deleted", F.lit(is_deleted))

        changes = self.entries.differences(source)
        if is_incremental:
            changes = changes.checkpoint()
            inserts = changes.filter(F.col("is_new"))
            deletes = changes.filter(F.col("is_deleted"))
            signatures = build_signatures(inserts, False).unionByName(
                build_signatures(deletes, True)
            )
        else:
            signatures = build_signatures(source, False)
        # Without deletion variants, an address has one signature per allowed edit, plus up to two.
        estimated_rows = characters * (200 - 2 * self.cutoff) // self.cutoff + 2 * count
        self._signature_table(state).upsert(
            signatures, version, expected_rows=estimated_rows
        )
        self.entries.upsert(changes, version, state)

    def _state(self) -> dict:
        state = self.entries.note()
        if state.get("cutoff") != self.cutoff:
            raise ValueError(
                f"{self.path} has not been refreshed for the cutoff {self.cutoff}"
            )
        return state

    def _sides(
        self, addresses: DataFrame, count: int, length: int, state: dict
    ) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        """Return the query signatures, the stored ones they may match, and a sample of each."""
        repartitioned = addresses.repartition(
            self._tasks(length, state["cuts"]), "address"
        )
        signature_args = ((), self.cutoff, self.cutoff, state["cuts"], True)
        left, signature_table = _generate_signatures(
            repartitioned, *signature_args
        ), self._signature_table(state)
        is_large = (
            length > BROADCAST_CHARACTERS
            and count * state["addresses"] >= SALT_FROM_PAIRS
        )
        if is_large and count >= FULL_SCAN_FRACTION * state["addresses"]:
            right = signature_table.read(before=self.entries.next_version())
            left_sample = _generate_signatures(
                repartitioned.sample(CENSUS_SHARE, seed=0), *signature_args
            )
            return left, right, [left_sample, right.sample(CENSUS_SHARE, seed=0)]
        left = materialize_to_storage(left, "signatures")
        right = signature_table.read(before=self.entries.next_version(), near=left)
        return (
            left,
            right,
            [side.sample(CENSUS_SHARE, seed=0) for side in (left, right)],
        )

    def search(self, rows: DataFrame, best: int | None = None) -> DataFrame:
        """Return the `similar_pairs` between `rows` and the index.

        Small queries are broadcast to avoid shuffling the index.
        """
        state = self._state()
        addresses = (
            rows.select("address")
            .filter(F.col("address") != "")
            .distinct()
            .checkpoint()
        )
        count, length = (
            addresses.agg(F.count("*"), F.sum(F.length("address"))).fillna(0).first()
        )
        cuts, tasks = state["cuts"], self._tasks(length, state["cuts"])
        left, right, samples = self._sides(addresses, count, length, state)
        if length * 3**cuts <= BROADCAST_CHARACTERS:
            return _join_and_score_pairs(
                F.broadcast(left), right, (), self.cutoff, tasks
            )

        tasks, pairs = (
            self._tasks(length + state["characters"], cuts),
            count * state["addresses"],
        )
        if pairs >= SALT_FROM_PAIRS:
            match_args = ((), self.cutoff, cuts)
            return _grouped_pairs(
                left, right, samples, *match_args, pairs, tasks, best=best
            )
        left, right = [side.repartition(tasks, "signature") for side in (left, right)]
        return _join_and_score_pairs(left.hint("merge"), right, (), self.cutoff, tasks)

    def tally(self, rows: DataFrame) -> DataFrame:
        """Return the best matching row and total match weight for each indexed `matched_address`.

        `rows` must have a unique `address`, a `rank` and a `weight`, and is evaluated more than
        once. The best row has the highest `match_score`, then the lowest rank. A large search
        pre-aggregates within each task, so shuffle size scales with addresses rather than pairs.
        """
        state = self._state()
        value_cols = [F.col(name).cast("long") for name in ("rank", "weight")]
        rows = rows.select("address", *value_cols).filter(F.col("address") != "")
        count, length = (
            rows.agg(F.count("*"), F.sum(F.length("address"))).fillna(0).first()
        )
        possible_pairs = count * state["addresses"]
        cutoff = self.cutoff
        if (
            state["cuts"]
            or possible_pairs < SALT_FROM_PAIRS
            or length <= BROADCAST_CHARACTERS
        ):
            pairs = self.search(rows).join(rows, "address")
        else:
            left, right, samples = self._sides(rows, count, length, state)
            pairs = _apply_by_signature(
                left.select("signature", "label", *rows.columns),
                right,
                samples,
                possible_pairs * CANDIDATE_FRACTION,
                self._tasks(length + state["characters"], 0),
                lambda chunk: [_aggregate_group_matches(chunk, cutoff)],
            )
        sort_key = F.struct((-F.col("match_score")).alias("deficit"), "rank", "address")
        score = (-F.col("best.deficit")).alias("match_score")
        return (
            pairs.groupBy("matched_address")
            .agg(F.min(sort_key).alias("best"), F.sum("weight").alias("weight"))
            .select("matched_address", "best.address", "best.rank", score, "weight")
        )

    def best_matches(self, rows: DataFrame) -> DataFrame:
        """Return the `best_matches` of `rows` among the entries, whose first column breaks ties."""
        if self._state()["addresses"] ** 2 < SALT_FROM_PAIRS:
            pairs = self.search(rows, best=1).checkpoint()
        else:
            # An exact match is always best, so skip the fuzzy search for addresses in the index.
            queries = (
                rows.select("address")
                .filter(F.col("address") != "")
                .distinct()
                .checkpoint()
            )
            indexed = self.entries.read(near=queries).select("address")
            indexed = indexed.withColumn("match_score", F.lit(100.0))
            queries = queries.join(indexed, "address", "left").checkpoint()
            exact_matches = queries.dropna().withColumn(
                "matched_address", F.col("address")
            )
            fuzzy_matches = self.search(
                queries.filter(F.col("match_score").isNull()), best=1
            )
            pairs = fuzzy_matches.unionByName(exact_matches).checkpoint()
        entries = self.entries.read(
            near=pairs.select(F.col("matched_address").alias("address"))
        )
        entry = F.struct(*entries.drop("address").columns).alias("entry")
        return _select_best_matches(
            pairs, entries.select(F.col("address").alias("matched_address"), entry), ()
        )
