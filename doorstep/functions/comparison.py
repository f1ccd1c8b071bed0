"""String similarity scoring and character-level diffs.

The similarity score is 200 * L / N, where L is the length of the longest common subsequence (LCS)
and N is the combined length of both strings, in code points. It ranges from 0 to 100. Unlike in
Levenshtein distance, a substitution costs a deletion and an insertion.

Spark has no built-in function for LCS or alignment, so both are implemented as Arrow UDFs.
Everything derived from them is a native expression.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Decimal digits of any script, plus superscript, subscript and circled digits.
DIGIT = r"[\p{Nd}%s]" % "".join(
    char for char in map(chr, range(0x20000)) if char.isdigit() and not char.isdecimal()
)

# A span where the two strings differ, followed by a span common to both.
ALIGNMENT_BLOCK_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("left", "right", "kept")]
)

# Below this length, a direct search is faster than building a suffix automaton.
AUTOMATON_FROM_CHARACTERS = 600


def _bit_parallel_lcs_lengths(
    left_texts: np.ndarray, right_texts: np.ndarray
) -> np.ndarray:
    """Compute the LCS lengths of a batch of string pairs.

    Uses the bit-parallel algorithm of Hyyrö (2004), with all left strings packed into one big
    integer. Padding after each string stops carries from propagating into the next.
    """
    # Encode one string per row, with character ids starting at 1 and zeros for padding.
    texts = [*left_texts, *right_texts]
    lengths = np.fromiter(map(len, texts), np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    char_ids = np.cumsum(np.bincount(code_points, minlength=1) > 0)
    matrix = np.zeros((len(texts), lengths.max() + 1), np.min_scalar_type(char_ids[-1]))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = char_ids[code_points]
    left, right = np.split(matrix, 2)

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    char_mask = unmatched = to_bitmask(left > 0)
    for column in right.T:
        match_mask = unmatched & to_bitmask(left == column[:, None])
        unmatched = ((unmatched + match_mask) | (unmatched ^ match_mask)) & char_mask
    packed = (char_mask ^ unmatched).to_bytes(left.size // 8 + 1, "little")
    matched = np.unpackbits(
        np.frombuffer(packed, np.uint8), count=left.size, bitorder="little"
    )
    return matched.reshape(left.shape).sum(axis=1)


def lcs_lengths(
    left: np.ndarray, right: np.ndarray, pair_lengths: np.ndarray
) -> np.ndarray:
    """Compute element-wise LCS lengths of two string arrays, given each pair's combined length."""
    # Bucket pairs by length so that one long string doesn't inflate padding for the whole batch.
    buckets = np.log2(pair_lengths + 1).astype(int)
    lengths = np.zeros(len(buckets), np.int32)
    for bucket in np.unique(buckets):
        in_bucket = buckets == bucket
        lengths[in_bucket] = _bit_parallel_lcs_lengths(
            left[in_bucket], right[in_bucket]
        )
    return lengths


@F.arrow_udf(IntegerType())
def common_length(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the LCS length of two strings, treating null as empty."""
    left = left.fill_null("")
    right = right.fill_null("")
    pair_lengths = pc.add(pc.utf8_length(left), pc.utf8_length(right)).to_numpy()
    return pa.array(lcs_lengths(np.asarray(left), np.asarray(right), pair_lengths))


# Prevent Catalyst from inlining the UDF into filters on the score and evaluating it twice.
common_length = common_length.asNondeterministic()


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the unrounded similarity score: 100 if both are empty, null if either is null."""
    total_len = F.length(left) + F.length(right)
    return F.when(total_len == 0, 100.0).otherwise(
        200.0 * common_length(left, right) / total_len
    )


def _match_lengths(left: str, right: str) -> list[int]:
    """Return the length of the longest match in `right` for each start position in `left`.

    A suffix automaton (Blumer et al., 1985) of `right` accepts exactly its substrings, and takes
    linear time to build and run. Both strings are reversed so that matches are indexed by start
    position rather than end position.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for char in reversed(right):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while (
            state >= 0 and (target := transitions[state].setdefault(char, last)) == last
        ):
            state = suffix_links[state]
        if state >= 0 and lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
        elif state >= 0:
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone = len(transitions) - 1
            while state >= 0 and transitions[state][char] == target:
                transitions[state][char] = clone
                state = suffix_links[state]

    match_lengths, state, length = [], 0, 0
    for char in reversed(left):
        while state and char not in transitions[state]:
            state = suffix_links[state]
            length = lengths[state]
        state = transitions[state].get(char, 0)
        length = length + 1 if state else 0
        match_lengths.append(length)
    return match_lengths[::-1]


def _longest_common_substring(
    left: str, right: str, bounds: list[int]
) -> tuple[str, list[int]]:
    """Return the leftmost longest common substring and upper `bounds` on `_match_lengths`.

    The match lengths of two strings are upper bounds for any of their substrings. A match that
    reaches the largest bound is optimal, so one automaton is usually enough for a whole alignment.
    """
    if bounds:
        start = bounds.index(size := max(bounds))
        if start + size <= len(left) and left[start : start + size] in right:
            return left[start : start + size], bounds
    if len(left) >= AUTOMATON_FROM_CHARACTERS:
        return _longest_common_substring(left, right, _match_lengths(left, right))

    common, start = "", 0
    while start + len(common) < len(left):
        candidate = left[start : start + len(common) + 1]
        if candidate in right:
            common = candidate
        else:
            start += 1
    return common, bounds


def _alignment_blocks(left: str, right: str) -> list[tuple[str, str, str]]:
    """Align two strings by splitting on the leftmost longest common substring, then each side."""
    blocks = []
    stack = [(left, right, "", [])]
    while stack:
        left, right, common_after, bounds = stack.pop()
        common, bounds = _longest_common_substring(left, right, bounds)
        if common:
            left_before, _, left_after = left.partition(common)
            right_before, _, right_after = right.partition(common)
            stack += [
                (
                    left_after,
                    right_after,
                    common_after,
                    bounds[len(left) - len(left_after) :],
                ),
                (left_before, right_before, common, bounds[: len(left_before)]),
            ]
        else:
            blocks.append((left, right, common_after))
    return blocks


@F.arrow_udf(ArrayType(ALIGNMENT_BLOCK_SCHEMA))
def _align_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Align each pair of strings. Null rows return null without conversion to Python objects."""
    pairs = zip(left.drop_null().to_pylist(), right.drop_null().to_pylist())
    block_type = pa.struct({name: pa.string() for name in ALIGNMENT_BLOCK_SCHEMA.names})
    blocks = pa.array(
        [_alignment_blocks(*pair) for pair in pairs], pa.list_(block_type)
    )
    is_null = np.asarray(left.is_null())
    return blocks.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))


def align_texts(left: Column | str, right: Column | str) -> Column:
    """Align two strings into blocks of left-only, right-only and common text."""
    left = F.coalesce(left, F.lit(""))
    right = F.coalesce(right, F.lit(""))
    differs = left != right
    no_diff = F.struct(
        F.lit("").alias("left"), F.lit("").alias("right"), left.alias("kept")
    )
    return F.coalesce(
        _align_batch(F.when(differs, left), F.when(differs, right)), F.array(no_diff)
    )


def difference_type(blocks: Column | str) -> Column:
    """Classify an alignment. Any changed digit is Numerical, as it may mean a different address."""
    changed = F.array_join(
        F.transform(blocks, lambda b: F.concat(b["left"], b["right"])), ""
    )
    n_changed = F.length(changed)
    return (
        F.when(changed.rlike(DIGIT), "Numerical")
        .when(n_changed == 0, "No Difference")
        .when(n_changed == 1, "1 Letter Off")
        .when(n_changed == 2, "2 Letters Off")
        .when(n_changed == 3, "3 Letters Off")
        .otherwise(">3 Letters Off")
    )


def highlight_differences(blocks: Column | str) -> Column:
    """Format an alignment with changed characters in brackets: `[f] [p] [h] i l i p`.

    Within a differing span the shorter side comes first, with ties going to the left side.
    """

    def format_block(block: Column) -> Column:
        left, right = block["left"], block["right"]
        right_first = F.length(right) < F.length(left)
        gap = F.when(right_first, F.concat(right, left)).otherwise(
            F.concat(left, right)
        )
        return F.concat(
            F.regexp_replace(gap, "(?s).", " [$0]"),
            F.regexp_replace(block["kept"], "(?s).", " $0"),
        )

    return F.substr(F.array_join(F.transform(blocks, format_block), ""), F.lit(2))
