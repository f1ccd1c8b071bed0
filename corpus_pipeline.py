"""Prepare packed training sequences from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains documents.parquet, labels.parquet and benchmark.parquet. Each stage reads the
previous stage's Parquet output, so losing an executor recomputes at most part of one stage.

All stages accept null and empty texts and empty tables, and all but the last preserve extra
columns. Filters keep or drop rows with the same `doc_id` together. Rows with a null `doc_id` are
keyed by a hash of their text.
"""

import argparse
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import duplicates, filters, known_texts, privacy, tokens
from doorstep.sources.storage import new_output_dir

# Broadcast up to this many rejected document ids to avoid shuffling the document text.
MAX_BROADCAST_IDS = 2_000_000


def _row_key() -> Column:
    """Return `doc_id`, or a text hash if null. The hash is large so that dedup prefers real ids."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.coalesce("doc_id", F.shiftrightunsigned(text_hash, 1))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    train_labels = labels.filter(~filters.is_held_out(F.col("doc_id")))
    toxic_ids = (
        filters.score_toxicity(docs.withColumn("doc_id", _row_key()), train_labels)
        .filter(F.col("score") >= filters.TOXICITY_THRESHOLD)
        .select(F.col("doc_id").alias("rejected_id"))
    )
    if toxic_ids.count() <= MAX_BROADCAST_IDS:
        toxic_ids = F.broadcast(toxic_ids)
    return docs.join(toxic_ids, _row_key() == toxic_ids.rejected_id, "left_anti")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one copy of the lowest-id document in each component."""
    decisions = (
        duplicates.simhash_components(docs.withColumn("doc_id", _row_key()))
        .groupBy(F.col("doc_id").alias("judged_id"))
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            (F.count("*") > 1).alias("repeats"),
        )
        .filter(~F.col("stays") | F.col("repeats"))
        .checkpoint()
    )
    needs_exact_dedup = not decisions.filter(F.col("stays")).isEmpty()
    if decisions.count() <= MAX_BROADCAST_IDS:
        decisions = F.broadcast(decisions)
    join_condition = _row_key() == decisions.judged_id
    deduped = docs.join(decisions, join_condition, "left_anti")
    if needs_exact_dedup:
        repeated_docs = docs.join(
            decisions, join_condition & decisions.stays, "left_semi"
        )
        deduped = deduped.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))
    return deduped


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated_ids = (
        known_texts.find_benchmark_passages(
            docs.withColumn("doc_id", _row_key()), benchmark
        )
        .select(F.col("doc_id").alias("rejected_id"))
        .checkpoint()
    )
    if contaminated_ids.count() <= MAX_BROADCAST_IDS:
        contaminated_ids = F.broadcast(contaminated_ids)
    return docs.join(
        contaminated_ids, _row_key() == contaminated_ids.rejected_id, "left_anti"
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal data and the terms that reveal it, and update `n_chars`."""
    sanitised = privacy.sanitise(docs.select("text", F.struct("*").alias("document")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return sanitised.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the pieces with their ids."""
    tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return tokens.sequence_pieces(tokens.pack_sequences(docs, tokenizer_file))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the packed sequence pieces."""
    staging_dir = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
