"""Corpus filters trained on labels: toxicity scoring and URL template classification."""

import itertools
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.sources.storage import (
    ensure_checkpoint_dir,
    new_output_dir,
    materialize_to_storage,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TOXICITY_THRESHOLD = 0.7

# Kneser-Ney absolute discount, which moves probability mass to the next lower n-gram order.
DISCOUNT = 0.75

# Each class contributes part of every count to a pool shared by both classes: its expected count
# at SHARED_ODDS times its prior odds, plus SHARED_COUNT. With lower values, differences between
# languages and topics outweigh the differences between the classes.
SHARED_ODDS, SHARED_COUNT = 3, 1.5

# Maximum number of rows to broadcast from a lookup table with a few numeric columns.
BROADCAST_ROWS = 1_500_000

# Number of cross-validation folds for the calibration sample.
NUM_FOLDS = 3


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per `word`, with `previous` (lag 1) and `before` (lag 2).

    Words are 32-bit hashes, and 0 pads both ends of a text. `bigram` packs `previous` and `word`
    into one long.
    """
    key_cols = [name for name in df.columns if name != "text"]
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    word_ids = F.concat(
        F.lit([0, 0]), F.transform(words, lambda word: F.hash(word)), F.lit([0])
    )
    shifted_cols = [
        F.slice("ids", start, F.size("ids") - 2).alias(name)
        for start, name in enumerate(["before", "previous", "word"], 1)
    ]
    high_bits = F.shiftleft(F.col("previous").cast("long"), 32)
    return (
        df.select(*key_cols, word_ids.alias("ids"))
        .select(*key_cols, F.inline(F.arrays_zip(*shifted_cols)))
        .withColumn("bigram", high_bits.bitwiseOR(F.col("word").bitwiseAND(0xFFFFFFFF)))
    )


def _class_specific_counts(
    total: Column, toxic: Column, nontoxic: Column, toxic_prior: float
) -> list[Column]:
    """Return the toxic and non-toxic counts left after pooling, given their fractions of `total`."""
    class_counts = []
    for fraction, prior in (toxic, toxic_prior), (nontoxic, 1 - toxic_prior):
        shared_fraction = SHARED_ODDS * prior / (SHARED_ODDS * prior + 1 - prior)
        class_counts.append(
            F.greatest(total * (fraction - shared_fraction) - SHARED_COUNT, F.lit(0.0))
        )
    return class_counts


def _toxic_fraction(
    total: Column, class_counts: list[Column], backoff_share: Column
) -> Column:
    """Return the toxic-specific count plus its share of the pool, as a fraction of `total`."""
    return (
        class_counts[0] + backoff_share * (total - class_counts[0] - class_counts[1])
    ) / total


def _most_frequent_rows(df: DataFrame, count: str) -> tuple[DataFrame, bool]:
    """Return at most `BROADCAST_ROWS` top rows by `count`, and whether all rows are included."""
    log2_bucket = F.floor(F.log2(count))
    cumulative_rows = 0
    for bucket, num_rows in sorted(
        df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > BROADCAST_ROWS:
            return df.filter(log2_bucket > bucket), False
    return df, True


def _fit_logistic_calibration(histogram: list[Row]) -> tuple[float, float, float]:
    """Fit an intercept, a slope and a label noise rate to counts by `margin` and `toxic`.

    A few mislabelled examples with large margins would flatten a plain logistic fit. Each iteration
    therefore estimates the probability that each label is wrong, then takes a damped Newton step
    using the corrected labels.
    """
    margin, toxic, count = np.array(histogram, float).reshape(-1, 3).T
    design = np.stack([np.ones_like(margin), margin])
    coefs = np.zeros(2)
    # A weak prior keeps both coefficients finite when the classes are perfectly separable.
    precision = np.diag([10.0**-2, 200.0**-2])
    noise_rate = 0.01
    for _ in range(300):
        p_toxic = (1 + np.tanh(coefs @ design / 2)) / 2
        p_mismatch = np.abs(toxic - p_toxic)
        p_mislabelled = (
            noise_rate
            * p_mismatch
            / (noise_rate * p_mismatch + (1 - noise_rate) * (1 - p_mismatch))
        )
        # A pseudocount of one wrong label in 100 keeps the noise rate above zero.
        noise_rate = (count @ p_mislabelled + 1) / (count.sum() + 100)
        gradient = (
            design @ (count * (np.abs(toxic - p_mislabelled) - p_toxic))
            - precision @ coefs
        )
        hessian = design * (count * p_toxic * (1 - p_toxic)) @ design.T + precision
        coefs += np.linalg.solve(hessian, gradient) / 4
    return float(coefs[0]), float(coefs[1]), float(noise_rate)


def toxicity_margins(
    texts: DataFrame, examples: DataFrame, min_count: int = 4
) -> DataFrame:
    """Compare the likelihood of each text under toxic and non-toxic Kneser-Ney bigram models.

    The models are trained on all `examples`, each with a `text` and a `toxic` label of 0 or 1. Each
    class discounts its count of an n-gram, and the discounted mass is pooled and redistributed: by
    the last word's class shares for a bigram, and by the class priors for a unigram. A rare n-gram
    therefore relies on the pooled counts and gains weight gradually as evidence accumulates. With
    s as the resulting share of class c,

        P(w | v, c) = (s(v w) (count(v w) - D) + s(any) backoff(v) P(w | c)) / total(v, c),

    and P(w | c) is built the same way from the continuation count, the number of distinct words
    that precede w. Bigrams below `min_count` give all their mass to the backoff, as do words below
    it that have no class-specific count. Evidence is counted in distinct contexts, so duplicates of
    one toxic document don't make its words toxic.

    Model size grows with the labelled text. The most frequent rows are broadcast, which covers the
    full models up to about 150,000 labelled documents. Only bigrams that the broadcast joins leave
    unresolved are shuffled, pre-aggregated per document, so frequent words are never shuffled.

    Returns `doc_id` and `margin` for each distinct `doc_id` and `text`. The margin is the toxic
    minus the non-toxic log-likelihood per word. Null text is treated as empty, and other columns
    are ignored.
    """
    spark = texts.sparkSession
    output_dir = new_output_dir(spark, "toxicity")
    documents = texts.select("doc_id", "text")
    labelled_bigrams = _explode_bigrams(examples.select("toxic", "text"))

    # Aggregate the rare bigrams that end in the same word into one row.
    frequent_bigram = F.when(F.col("count") >= min_count, F.col("bigram"))
    first_word = F.shiftright("bigram", 32).cast("int")
    last_word = F.shiftright(F.shiftleft("bigram", 32), 32).cast("int")
    (
        labelled_bigrams.groupBy("bigram")
        .agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic"))
        .groupBy(last_word.alias("word"), frequent_bigram.alias("bigram"))
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("contexts"),
            F.sum(F.col("toxic") / F.col("count")).alias("toxic_contexts"),
        )
        .write.parquet(f"{output_dir}/counts")
    )
    counts = spark.read.parquet(f"{output_dir}/counts")

    # Every distinct bigram adds one to its last word's continuation count, split between classes.
    sum_exprs = [
        F.sum(name).alias(name) for name in ("count", "contexts", "toxic_contexts")
    ]
    counts.groupBy("word").agg(*sum_exprs).write.parquet(f"{output_dir}/words")
    words = spark.read.parquet(f"{output_dir}/words")
    corpus_stats = words.agg(F.count("*").alias("words"), *sum_exprs).fillna(0).first()
    toxic_prior = (corpus_stats.toxic_contexts + 0.5) / (corpus_stats.contexts + 1)
    toxic_rate = F.col("toxic_contexts") / F.col("contexts")

    class_counts = _class_specific_counts(
        F.col("contexts"), toxic_rate, 1 - toxic_rate, toxic_prior
    )
    unigrams = words.filter(
        (F.col("contexts") >= min_count) | (class_counts[0] + class_counts[1] > 0)
    ).select(
        "word",
        (F.col("contexts") - DISCOUNT).alias("word_mass"),
        _toxic_fraction(F.col("contexts"), class_counts, F.lit(toxic_prior)).alias(
            "word_share"
        ),
    )
    toxic_word_mass = F.col("word_mass") * F.col("word_share")
    vocab_mass, toxic_vocab_mass = (
        unigrams.agg(F.sum("word_mass"), F.sum(toxic_word_mass)).fillna(0).first()
    )
    smoothing_mass = corpus_stats.contexts + 1 - vocab_mass

    # `settings` counts a bigram's distinct left contexts (preceding words) per class. The occurrence
    # count is an upper bound on it, so skip bigrams with no class-specific count even at that bound.
    upper_bounds = _class_specific_counts(
        F.col("count"), toxic_rate, 1 - toxic_rate, toxic_prior
    )
    is_candidate = F.col("bigram").isNotNull() & (upper_bounds[0] + upper_bounds[1] > 0)
    candidates = counts.filter(is_candidate).select("bigram")
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    left_context_stats = (
        labelled_bigrams.join(candidates, "bigram", "left_semi")
        .select("bigram", "before", "toxic")
        .distinct()
        .groupBy("bigram")
        .agg(F.count("*").alias("settings"), F.avg("toxic").alias("by_settings"))
    )
    fractions = F.least(toxic_rate, "by_settings"), 1 - F.greatest(
        toxic_rate, "by_settings"
    )
    backoff_share = F.coalesce("word_share", F.lit(toxic_prior))
    class_counts = _class_specific_counts(F.col("settings"), *fractions, toxic_prior)
    toxic_share = F.coalesce(
        _toxic_fraction(F.col("settings"), class_counts, backoff_share), backoff_share
    )
    (
        counts.filter(F.col("bigram").isNotNull())
        .join(left_context_stats, "bigram", "left")
        .join(unigrams, "word", "left")
        .select(
            "bigram",
            (F.col("count") - DISCOUNT).alias("mass"),
            toxic_share.alias("share"),
        )
        .write.parquet(f"{output_dir}/bigrams")
    )
    bigrams = spark.read.parquet(f"{output_dir}/bigrams")
    toxic_mass = F.col("mass") * F.col("share")
    contexts = (
        bigrams.groupBy(first_word.alias("previous"))
        .agg(F.sum("mass").alias("kept"), F.sum(toxic_mass).alias("kept_toxic"))
        .join(words.select(F.col("word").alias("previous"), "count"), "previous")
        .withColumn("backoff", F.col("count") - F.col("kept"))
        .select(
            "previous",
            "backoff",
            F.col("count").alias("total"),
            (F.col("kept_toxic") + toxic_prior * F.col("backoff")).alias("toxic_total"),
        )
        .checkpoint()
    )

    def compute_likelihood(
        prior: float,
        word_mass: Column,
        total_word_mass: float,
        mass: Column,
        total: Column,
    ):
        p_unigram = (
            F.zeroifnull(word_mass) + prior * smoothing_mass / (corpus_stats.words + 1)
        ) / (total_word_mass + prior * smoothing_mass)
        return F.coalesce(
            (F.zeroifnull(mass) + prior * F.col("backoff") * p_unigram) / total,
            p_unigram,
        )

    toxic_likelihood = compute_likelihood(
        toxic_prior, toxic_word_mass, toxic_vocab_mass, toxic_mass, F.col("toxic_total")
    )
    nontoxic_likelihood = compute_likelihood(
        1 - toxic_prior,
        F.col("word_mass") - toxic_word_mass,
        vocab_mass - toxic_vocab_mass,
        F.col("mass") - toxic_mass,
        F.col("total") - F.col("toxic_total"),
    )
    log_ratio = F.ln(toxic_likelihood / nontoxic_likelihood)

    # Aggregate bigrams resolved by the broadcast joins into one row per document, with null `bigram`.
    occurrences = _explode_bigrams(documents.withColumn("text_hash", F.hash("text")))
    is_resolved = F.lit(True)
    for lookup_df, join_key, count_col in (
        (bigrams, "bigram", "mass"),
        (unigrams, "word", "word_mass"),
        (contexts, "previous", "total"),
    ):
        top_rows, is_complete = _most_frequent_rows(lookup_df, count_col)
        occurrences = occurrences.join(F.broadcast(top_rows), join_key, "left")
        is_resolved &= F.lit(is_complete) | F.col(count_col).isNotNull()
    unresolved_bigram = F.when(~is_resolved, F.col("bigram"))
    (
        occurrences.groupBy("doc_id", "text_hash", unresolved_bigram.alias("bigram"))
        .agg(
            F.count("*").alias("times"),
            F.avg(F.when(is_resolved, log_ratio)).alias("log_ratio"),
        )
        .write.parquet(f"{output_dir}/subtotals")
    )
    subtotals = spark.read.parquet(f"{output_dir}/subtotals")
    rare_bigrams = subtotals.filter(F.col("bigram").isNotNull()).drop("log_ratio")
    rare_log_ratios = (
        rare_bigrams.select("bigram")
        .distinct()
        .join(bigrams, "bigram", "left")
        .withColumns({"previous": first_word, "word": last_word})
        .join(unigrams, "word", "left")
        .join(contexts, "previous", "left")
        .select("bigram", log_ratio.alias("log_ratio"))
        .checkpoint()
    )
    mean_log_ratio = F.sum(F.col("times") * F.col("log_ratio")) / F.sum("times")
    return (
        subtotals.filter(F.col("bigram").isNull())
        .unionByName(rare_bigrams.join(rare_log_ratios, "bigram"))
        .groupBy("doc_id", "text_hash")
        .agg(F.round(mean_log_ratio, 9).alias("margin"))
        .drop("text_hash")
        .checkpoint()
    )


def out_of_fold_margins(examples: DataFrame, min_count: int = 4) -> DataFrame:
    """Return each example's `doc_id`, `toxic` and `margin` from models trained on the other folds.

    Folds are assigned by text hash, so duplicates cannot leak between training and scoring.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    fold = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), NUM_FOLDS)
    # Run folds sequentially so the driver doesn't hold all their plans and broadcasts at once.
    fold_margins = [
        toxicity_margins(
            examples.filter(fold == fold_id),
            examples.filter(fold != fold_id),
            min_count,
        )
        for fold_id in range(NUM_FOLDS)
    ]
    labels = examples.select("doc_id", "toxic").distinct()
    return labels.join(reduce(DataFrame.union, fold_margins), "doc_id")


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    min_count: int = 4,
    max_calibration_rows: int = 10_000,
) -> DataFrame:
    """Return each document's `doc_id`, `margin` and `score`, the probability of label 1.

    The `toxicity_margins` models are trained on all documents with a `toxic` label of 0 or 1.
    Logistic calibration converts margins to probabilities. In-sample margins are overconfident, so
    the calibration is fitted on the `out_of_fold_margins` of a sample of at most
    `max_calibration_rows` labelled ids. It accounts for label noise, and scores stay at least the
    estimated noise rate away from 0 and 1.

    Null text is treated as empty, and without labels all scores are 0.5. Rows with a null id are
    scored but unlabelled. Conflicting labels resolve to toxic. The result has one row per distinct
    id and text, so repeated rows are deduplicated and empty input returns no rows. Long texts are
    not truncated. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .checkpoint()
    )
    if labels.count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)
    examples = documents.join(labels, "doc_id")

    sampled_labels = (
        examples.select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_calibration_rows)
    )
    sample = documents.join(F.broadcast(sampled_labels.distinct()), "doc_id").hint(
        "rebalance"
    )
    oof_margins = out_of_fold_margins(
        materialize_to_storage(sample, "toxicity-sample"), min_count
    )
    # At most 2,001 bins for each label.
    margin_bin = F.round(F.greatest(F.lit(-1.0), F.least("margin", F.lit(1.0))), 3)
    histogram = oof_margins.groupBy(margin_bin, "toxic").count().collect()
    intercept, slope, noise_rate = _fit_logistic_calibration(sorted(histogram))

    margins = toxicity_margins(documents, examples, min_count)
    signed_score = F.tanh((intercept + slope * F.col("margin")) / 2)
    return margins.withColumn("score", 0.5 + (0.5 - noise_rate) * signed_score)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the evaluation holdout, a deterministic one-third split."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and score every document's toxicity."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"))
    return score_toxicity(documents, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Variable parts of a path segment: long hexadecimal ids and numbers.
URL_VARIABLE_PATTERN = r"[0-9a-fA-F-]{16,}|[0-9]+"

# Non-content HTML: comments, script, style and nav elements, and any remaining tags.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1>|\z)|<[^>]*+>?"
)

# A page with fewer visible letters and digits than this is a stub.
STUB_LETTER_THRESHOLD = 300


def is_stub(html: Column) -> Column:
    """Return whether a page has almost no visible text, or null if its HTML is null."""
    visible_text = F.regexp_replace(html, MARKUP_PATTERN, " ")
    return (
        F.length(F.regexp_replace(visible_text, r"[^\p{L}\p{N}]+", ""))
        < STUB_LETTER_THRESHOLD
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = URL_RULES,
    unwanted: Column | None = None,
    min_purity: float = 0.8,
    max_rare_pages: int = 3,
    min_fanout: int = 8,
    suspect: Column | None = None,
) -> DataFrame:
    """Allow or block each page's `url` by the longest matching rule, falling back to its template.

    A page's label is the first non-null of `unwanted` (a boolean expression over `pages`, such as a
    reviewer's decision), its matching rule, and `suspect` (a weaker boolean signal). Each host's
    paths form a tree, which is simplified top-down until convergence:

    - Numbers and ids become `#`. A node's children with at most `max_rare_pages` pages become `*`
      if there are at least `min_fanout` of them.
    - Labelled siblings are grouped by whether their unwanted rate exceeds 0.5. Those within two
      standard errors of their group's pooled rate are merged and named `{first..last}`.

    A template is blocked if its purity, (unwanted + 1) / (labelled + 2), is at least `min_purity`.
    An unlabelled branch is therefore allowed regardless of its siblings.

    Returns each row's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. A URL
    that is null or lacks `://` has an empty host and path. Ids may be null or repeated, and rows
    are not deduplicated. Path depth is unlimited. Ties in rule length go to the first rule. Empty
    input returns no rows, and other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = new_output_dir(spark, "url-templates")
    url, url_pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, url_pattern, 1)
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("says"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    null_rule = F.lit(None).cast("struct<name string, says string>")
    urls = (
        pages.select(
            "page_id",
            F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            F.regexp_extract(url, url_pattern, 2).alias("path"),
            F.lit(unwanted).cast("boolean").alias("unwanted"),
            F.lit(suspect).cast("boolean").alias("suspect"),
        )
        .withColumn("rule", F.coalesce(*rule_matches, null_rule))
        .withColumn(
            "unwanted", F.coalesce("unwanted", F.col("rule.says") == "block", "suspect")
        )
        .withColumn("shape", F.regexp_replace("path", URL_VARIABLE_PATTERN, "#"))
    )
    leaves = (
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("unwanted").alias("labelled"),
            F.count_if("unwanted").alias("unwanted"),
        )
        .withColumns(
            {"template": F.split("shape", "/"), "leaf": F.xxhash64("host", "shape")}
        )
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("pages", "labelled", "unwanted")]
    # Identify each node by a cumulative hash of its path, so the cost is linear in path depth.
    segment_hash = F.xxhash64("depth", "segment")
    prefix_hash = F.bit_xor(segment_hash).over(
        Window.partitionBy("leaf").orderBy("depth")
    )
    parent_hash = F.col("host_hash").bitwiseXOR(prefix_hash).bitwiseXOR(segment_hash)
    is_rare = F.col("pages") <= max_rare_pages
    unwanted_rate = F.try_divide("unwanted", "labelled")
    variance = F.try_divide(F.col("side_rate") * (1 - F.col("side_rate")), "labelled")
    for iteration in itertools.count():
        leaves.write.parquet(f"{output_dir}/{iteration}")
        leaves = spark.read.parquet(f"{output_dir}/{iteration}")
        path_segments = (
            leaves.withColumn("host_hash", F.xxhash64("host"))
            .select("*", F.posexplode("template").alias("depth", "segment"))
            .drop("host", "shape", "template")
            .withColumn("parent", parent_hash)
        )
        nodes = (
            path_segments.groupBy("parent", "segment")
            .agg(*sum_exprs)
            .withColumn("side", unwanted_rate > 0.5)
            .checkpoint()
        )
        high_fanout_parents = (
            nodes.filter(is_rare)
            .groupBy("parent")
            .count()
            .filter(F.col("count") >= min_fanout)
        )
        wildcards = (
            nodes.filter(is_rare & (F.col("segment") != "*"))
            .join(high_fanout_parents.checkpoint(), "parent", "left_semi")
            .select("parent", "segment", F.lit("*").alias("name"))
        )
        group_stats = nodes.dropna().groupBy("parent", "side").agg(*sum_exprs)
        group_stats = group_stats.select(
            "parent", "side", unwanted_rate.alias("side_rate")
        ).checkpoint()
        merge_candidates = (
            nodes.join(group_stats, ["parent", "side"])
            .filter(F.abs(unwanted_rate - F.col("side_rate")) <= 2 * F.sqrt(variance))
            .join(wildcards, ["parent", "segment"], "left_anti")
        )
        group_name = F.format_string("{%s..%s}", F.min("segment"), F.max("segment"))
        group_names = merge_candidates.groupBy("parent", "side").agg(
            F.when(F.count("*") > 1, group_name).alias("name")
        )
        merged = merge_candidates.join(
            group_names.dropna().checkpoint(), ["parent", "side"]
        )
        renames = wildcards.unionByName(merged.select(*wildcards.columns)).checkpoint()
        if renames.isEmpty():
            break

        # Apply only each path's shallowest rename, since merging changes the statistics below it.
        first_renames = (
            path_segments.join(renames, ["parent", "segment"])
            .groupBy("leaf")
            .agg(F.min(F.struct("depth", "name")).alias("change"))
        )
        updated_template = F.transform(
            "template",
            lambda segment, depth: F.when(
                depth == F.col("change.depth"), F.col("change.name")
            ).otherwise(segment),
        )
        leaves = (
            leaves.join(first_renames, "leaf", "left")
            .withColumn("template", updated_template)
            .drop("change")
        )

    leaves = leaves.withColumn("template", F.concat_ws("/", "template"))
    purity = (F.sum("unwanted") + 1) / (F.sum("labelled") + 2)
    purities = (
        leaves.groupBy("host", "template").agg(purity.alias("purity")).checkpoint()
    )
    templates = leaves.select("host", "shape", "template").join(
        purities, ["host", "template"]
    )
    template_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    return urls.join(templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.says", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by `URL_RULES`, falling back to its template's stub rate."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, suspect=is_stub(F.col("html")))
