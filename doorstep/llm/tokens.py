"""Count document tokens and pack them into fixed-length training sequences."""

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doorstep.sources.storage import new_output_dir

# The normalizers and pre-tokenizer pattern expected in a lowercasing, word-level BPE file.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Equivalent pattern with the most common case first, since the JVM tries alternatives in order.
PRE_TOKEN_PATTERN = r"\p{L}+|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+"

# Characters that need no Unicode composition and that the JVM classifies and lowercases like the
# tokenizer: ASCII except "|" (used in special tokens), Latin, Cyrillic, dashes and quotes, CJK.
REGULAR_CHARS = r"!-{}~¡-įı-ɏЀ-ҁ‐-‧一-龥"
IRREGULAR_CHAR_PATTERN = rf"[^ -z](?<![\t\n\r{REGULAR_CHARS}])"
IRREGULAR_WORD_PATTERN = rf"(?<![^ \t\n\r])[{REGULAR_CHARS}]*+[^ \t\n\r]++"

# Scan for word boundaries in blocks of this size so the masks fit in the CPU cache.
BLOCK_BYTES = 1 << 17

SEQUENCE_SCHEMA = """
    ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""


def count_tokens(
    documents: DataFrame, tokenizer_file: str, broadcast_pre_tokens: int = 750_000
) -> DataFrame:
    """Count tokens per document with a word-level BPE, returning `doc_id`, `n_bytes`, `n_tokens`.

    BPE never merges across pre-tokens, so each distinct pre-token is encoded once. A document's
    count is the sum of frequency times subword count over its pre-tokens; no token ids are stored.
    Pre-tokenization runs in Spark. Words with characters outside `REGULAR_CHARS`, including special
    tokens, go to the tokenizer unsplit, which keeps the count exact in every script.

    Up to `broadcast_pre_tokens` of the most frequent pre-tokens are broadcast. That removes the
    hot keys, so the rest can use a shuffle join without skew.

    Null texts are treated as empty and null ids are preserved. Returns one row per distinct id and
    text, so duplicate rows are deduplicated and empty input gives empty output. Long texts are not
    truncated. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    if (
        normalizers != WORD_NORMALIZERS
        or json.dumps(WORD_SPLIT_PATTERN) not in pre_tokenizer_json
    ):
        raise ValueError(f"{tokenizer_file} is not a lower-casing, word-level BPE")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("long")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encodings = tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            yield pa.array([len(encoding) for encoding in encodings], pa.int64())

    text = F.coalesce("text", F.lit(""))
    regular_text = F.lower(F.regexp_replace(text, IRREGULAR_WORD_PATTERN, ""))
    pre_tokens = F.when(
        text.rlike(IRREGULAR_CHAR_PATTERN),
        F.concat(
            F.regexp_extract_all(regular_text, F.lit(PRE_TOKEN_PATTERN), 0),
            F.regexp_extract_all(text, F.lit(IRREGULAR_WORD_PATTERN), 0),
        ),
    ).otherwise(F.regexp_extract_all(F.lower(text), F.lit(PRE_TOKEN_PATTERN), 0))

    vocabulary_dir = new_output_dir(spark, "pre-tokens")
    (
        documents.select(F.explode(pre_tokens).alias("pre_token"))
        .groupBy("pre_token")
        .agg(F.floor(F.log2(F.count("*"))).alias("magnitude"))
        .withColumn("pieces", count_subwords("pre_token"))
        .write.parquet(vocabulary_dir)
    )
    vocabulary = spark.read.parquet(vocabulary_dir)

    # Scan the log2 frequency histogram in descending order until the broadcast limit is exceeded.
    max_rare_magnitude, running_total = -1, 0
    for magnitude, size in sorted(
        vocabulary.groupBy("magnitude").count().collect(), reverse=True
    ):
        running_total += size
        if running_total > broadcast_pre_tokens:
            max_rare_magnitude = magnitude
            break
    common_vocab = vocabulary.filter(F.col("magnitude") > max_rare_magnitude).drop(
        "magnitude"
    )
    rare_vocab = vocabulary.filter(F.col("magnitude") <= max_rare_magnitude).drop(
        "magnitude"
    )

    # Run-length encode each document's sorted pre-tokens to get frequencies without a shuffle.
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size("sorted")),
        lambda i: (i > 0) & ~F.get("sorted", i - 1).eqNullSafe(F.get("sorted", i)),
    )
    runs = F.transform(
        "run_ends",
        lambda end, i: F.struct(
            F.get("sorted", end - 1).alias("pre_token"),
            (end - F.coalesce(F.get("run_ends", i - 1), F.lit(0))).alias("frequency"),
        ),
    )
    doc_keys = ["doc_id", "n_bytes", "text_hash"]
    frequencies = (
        documents.select(
            "doc_id",
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.hash(text).alias("text_hash"),
            F.sort_array(pre_tokens).alias("sorted"),
        )
        .withColumn("run_ends", run_ends)
        .withColumn("runs", runs)
        .select(*doc_keys, F.posexplode_outer("runs").alias("run_no", "run"))
        .select(
            *doc_keys, (F.coalesce("run_no", F.lit(0)) == 0).alias("opens_row"), "run.*"
        )
    )

    # Broadcast join matches are summed into one row per document, which gets a placeholder join key
    # to avoid null-key skew in the second join. It can't match, as no pre-token contains a space.
    unmatched_pre_token = F.when(F.col("pieces").isNull(), F.col("pre_token"))
    placeholder_key = F.concat_ws(" ", *doc_keys)
    n_subwords = F.coalesce("pieces", F.lit(1))
    return (
        frequencies.join(F.broadcast(common_vocab), "pre_token", "left")
        .groupBy(*doc_keys, unmatched_pre_token.alias("pre_token"))
        .agg(
            F.sum(F.col("frequency") * n_subwords).alias("subtotal"),
            F.count_if("opens_row").alias("rows"),
        )
        .withColumn("pre_token", F.coalesce("pre_token", placeholder_key))
        .join(rare_vocab, "pre_token", "left")
        .groupBy(*doc_keys)
        .agg(
            (F.sum(F.col("subtotal") * n_subwords) / F.sum("rows"))
            .cast("long")
            .alias("n_tokens")
        )
        .select("doc_id", "n_bytes", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return byte and token counts per document, flagging those `over_limit` for a context window.

    The tokenizer defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(documents, tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def _find_word_boundaries(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the texts and a mask of guaranteed pre-token boundaries.

    A boundary precedes each space that follows a visible ASCII character or one in U+00C0 to
    U+07FF, and each comma or period that follows a-z.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(offsets[0] + 2, len(data), BLOCK_BYTES):
        block = data[start - 2 : start + BLOCK_BYTES]
        lead = block[:-2]
        prev = block[1:-1]
        curr = block[2:]
        after_word = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
        after_letter = (prev >= ord("a")) & (prev <= ord("z"))
        is_punct = (curr == ord(",")) | (curr == ord("."))
        is_boundary[start : start + len(curr)] = (
            after_word & (curr == 0x20) | after_letter & is_punct
        )
    return offsets, is_boundary


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words (zero-copy), also returning the index of each text's first word."""
    offsets, is_boundary = _find_word_boundaries(texts)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), texts.buffers()[2]
    )
    return words, np.searchsorted(boundaries, offsets)


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's token ids. The tokenizer is slow, so each distinct word is encoded once."""
    words, text_offsets = _split_words(pc.fill_null(texts.cast(pa.string()), ""))
    # Arrow's default memory pool would retain the hash table's memory.
    words = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())

    # Amortize per-call overhead by encoding words together when BPE can't merge across them.
    offsets, is_boundary = _find_word_boundaries(words.dictionary)
    is_boundary[offsets[::256]] = False
    data = words.dictionary.buffers()[2].to_pybytes()
    chunks = (
        [data[a:b].decode()]
        for a, b in itertools.pairwise(offsets[~is_boundary[offsets]])
    )
    encoded = (
        tokenizer.encode_batch_fast(chunk, add_special_tokens=False)[0].ids
        for chunk in chunks
    )
    ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
    id_offsets = np.searchsorted(
        np.cumsum(token_bytes[ids], dtype=np.int32), offsets, side="right"
    )
    ids_by_word = pa.LargeListArray.from_arrays(id_offsets, ids)

    for start, end in itertools.pairwise(text_offsets):
        yield ids_by_word.take(words.indices[start:end]).values.to_numpy()


def _pack_harmonic_bins(
    documents: Iterator[tuple[int | None, np.ndarray]],
    capacity: int,
    max_padding: float,
) -> Iterator[list[Piece]]:
    """Split documents into pieces and bin-pack them; a bin of size class k closes at k pieces."""
    lengths = np.arange(1, capacity + 1)
    within_padding_limit = capacity % lengths <= max_padding * capacity
    longest_fit = np.maximum.accumulate(lengths * within_padding_limit).tolist()

    open_bins: dict[int, list[Piece]] = {}
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            length = longest_fit[min(len(ids) - start, capacity) - 1]
            size_class = capacity // length
            pieces = open_bins.setdefault(size_class, [])
            pieces.append(
                Piece(doc_id, start, len(ids), ids[start : start + length].copy())
            )
            if len(pieces) == size_class:
                yield open_bins.pop(size_class)
            start += length

    # At most one bin per class is still open. Repack their pieces using first-fit decreasing.
    mixed_bins: list[list[Piece]] = []
    free_space: list[int] = []
    for piece in sorted(
        itertools.chain(*open_bins.values()), key=lambda p: -len(p.ids)
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= len(piece.ids)),
            len(free_space),
        )
        if bin_index == len(free_space):
            mixed_bins.append([])
            free_space.append(capacity)
        mixed_bins[bin_index].append(piece)
        free_space[bin_index] -= len(piece.ids)
    yield from mixed_bins


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_token_id: int = 0,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize documents with a byte-level BPE and apply harmonic bin packing (Lee and Lee).

    A piece longer than `capacity` / (k + 1) and at most `capacity` / k is in size class k, and a
    sequence holds exactly k pieces of one class. This needs no search or global state, so each
    partition is packed independently without a shuffle. Each document gets `eos_token_id` appended
    and is split only if it would leave more than `max_padding` of its slot in a sequence empty.

    Returns one row per sequence: `sequence_id`, unique but not consecutive; `ids`, little-endian
    unsigned 32-bit integers without padding; and `pieces`, each with its `doc_id`, its `start` in
    the document, `length`, the document's `doc_tokens` and its `offset` in the sequence. Partitions
    are sorted first so that task retries build the same sequences.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only `eos_token_id`, and empty input yields no sequences. Long texts span as many sequences as
    needed. Other columns are ignored.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive and max_padding not negative")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre_tokenizer = config["pre_tokenizer"] or {}
    spans_words = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" ,.")
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or spans_words
        or not byte_level.items() <= pre_tokenizer.items()
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = ("doc_id", "start", "length", "doc_tokens", "offset")
    piece_type = pa.struct(dict.fromkeys(fields, pa.int64()))
    arrow_schema = pa.schema({"ids": pa.binary(), "pieces": pa.list_(piece_type)})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = np.array([len(token) for token in tokens], np.int32)
        tokenized = (
            (doc_id, np.append(ids, eos_token_id).astype("<u4"))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                _encode(batch["text"], tokenizer, token_bytes),
            )
        )
        for bins in itertools.batched(
            _pack_harmonic_bins(tokenized, capacity, max_padding), 512
        ):
            sequences = []
            for pieces in bins:
                offsets = itertools.accumulate(
                    (len(piece.ids) for piece in pieces), initial=0
                )
                metadata = [
                    (
                        piece.doc_id,
                        piece.start,
                        len(piece.ids),
                        piece.doc_tokens,
                        offset,
                    )
                    for piece, offset in zip(pieces, offsets)
                ]
                sequences.append(
                    {"ids": b"".join(piece.ids for piece in pieces), "pieces": metadata}
                )
            yield pa.RecordBatch.from_pylist(sequences, arrow_schema)

    return (
        documents.select("doc_id", "text")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_sequences` output into one row per piece: source, position, ids, checksum."""
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids", F.substring("ids", 4 * piece.offset + 1, 4 * piece.length)
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece.

    The tokenizer defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return sequence_pieces(pack_sequences(documents, tokenizer_file)).drop("ids")
