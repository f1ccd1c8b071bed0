"""Evaluate the automatic methods against manually entered links, and audit those links.

Pair counts are computed as products of group sizes; the pairs themselves are never materialized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import strip_space
from doorstep.operators.similarity import best_matches
from doorstep.plans.directory import directory_prepare, load_matchable_rows
from doorstep.plans.entities import entity_members
from doorstep.plans.links import resolved_links
from doorstep.plans.sites import clean_sites
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources.storage import ensure_checkpoint_dir


def evaluate_matches_against_links(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Count linked outreaches (`examples`) and correctly matched ones (`correct`) per match score.

    Only links with an address on both sides are counted. Unmatched outreaches have a null score.
    """
    ensure_checkpoint_dir(spark)
    directory = (
        directory_prepare(spark, data_dir, rules)
        .select("address", "row_ord", "site_key")
        .checkpoint()
    )
    examples = (
        resolved_links(spark, data_dir, rules, directory)
        .filter(F.col("is_comparable"))
        .groupBy("address", F.col("site_key").alias("linked_key"))
        .count()
        .checkpoint()
    )
    is_correct = F.col("site_key") == F.col("linked_key")
    return (
        examples.join(
            best_matches(examples, directory, rules.cutoff), "address", "left"
        )
        .groupBy("match_score")
        .agg(
            F.sum("count").alias("examples"),
            F.sum(F.when(is_correct, F.col("count")).otherwise(0)).alias("correct"),
        )
    )


def cutoff_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall against manual links at each integer cutoff up to 100."""
    cutoffs = F.explode(F.sequence(F.lit(rules.cutoff), F.lit(100))).alias("cutoff")
    is_proposed = F.col("match_score") >= F.col("cutoff")
    counts = (
        evaluate_matches_against_links(spark, data_dir, rules)
        .select("*", cutoffs)
        .groupBy("cutoff")
        .agg(
            F.sum("examples").alias("labelled"),
            F.sum(F.when(is_proposed, F.col("examples"))).alias("proposed"),
            F.sum(F.when(is_proposed, F.col("correct"))).alias("correct"),
        )
    )
    return (
        spark.range(1)
        .select(cutoffs)
        .join(counts, "cutoff", "left")
        .fillna(0)
        .withColumn("match_precision", F.try_divide("correct", "proposed"))
        .withColumn("match_recall", F.try_divide("correct", "labelled"))
    )


def blocking_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the cost and recall of each blocking key for matching sites to directory rows.

    `pairs` is the number of candidate pairs, `largest_block` the number in the largest block, and
    `reduction` the fraction of all pairs pruned. `recall` is the fraction of linked
    (site, directory row) pairs that fall in the same block.
    """
    ensure_checkpoint_dir(spark)
    blocking_keys = {
        "zip5": F.col("zip5"),
        "zip_area": F.substring("zip5", 1, 3),
        "state": F.upper(strip_space("state")),
        "city": F.lower(strip_space("city")),
        "house_number": F.regexp_extract("address", r"\A0*([0-9]+)", 1),
        "name_sound": F.soundex(F.lower(strip_space("site_name"))),
    }
    key_names = F.lit(list(blocking_keys))
    blocks = F.map_from_arrays(key_names, F.array(*blocking_keys.values())).alias(
        "blocks"
    )
    exploded_blocks = F.explode("blocks").alias("blocking_key", "block")
    sites = clean_sites(spark, data_dir, rules).select("site_id", blocks)
    directory = (
        load_matchable_rows(spark, data_dir, rules)
        .select("row_ord", "site_key", "address", blocks)
        .checkpoint()
    )

    pair_counts = (
        sites.unionByName(directory, allowMissingColumns=True)
        .select("site_id", "row_ord", exploded_blocks)
        .filter(F.col("block") != "")
        .groupBy("blocking_key", "block")
        .agg((F.count("site_id").cast("double") * F.count("row_ord")).alias("pairs"))
        .groupBy("blocking_key")
        .agg(F.sum("pairs").alias("pairs"), F.max("pairs").alias("largest_block"))
    )
    is_same_block = (F.col("block") != "") & (
        F.col("block") == F.col("row_blocks")[F.col("blocking_key")]
    )
    recall_by_key = (
        resolved_links(spark, data_dir, rules, directory)
        .select("site_id", "row_ord")
        .distinct()
        .join(sites, "site_id")
        .join(
            directory.select("row_ord", F.col("blocks").alias("row_blocks")), "row_ord"
        )
        .select("row_blocks", exploded_blocks)
        .groupBy("blocking_key")
        .agg((F.count_if(is_same_block) / F.count("*")).alias("recall"))
    )
    total_pairs = float(sites.count() * directory.count())
    return (
        spark.range(1)
        .select(F.explode(key_names).alias("blocking_key"))
        .join(pair_counts, "blocking_key", "left")
        .fillna(0.0)
        .withColumn("reduction", 1 - F.try_divide("pairs", F.lit(total_pairs)))
        .join(recall_by_key, "blocking_key", "left")
    )


def grouping_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare three ways of grouping sites: by clean-up tag, by address and ZIP, and by entity.

    The ground truth is the sites whose resolved links all have the same site key. Pairwise
    precision and recall count pairs of these sites and are dominated by the largest groups. The
    B-cubed metrics average over sites, so they reflect the quality for a typical site.
    """
    ground_truth = (
        resolved_links(
            spark, data_dir, rules, directory_prepare(spark, data_dir, rules)
        )
        .filter(F.col("row_ord").isNotNull())
        .groupBy("site_id")
        .agg(F.min("site_key").alias("site_key"), F.max("site_key").alias("other_key"))
        .filter(F.col("site_key") == F.col("other_key"))
    )
    has_address_and_zip = (F.col("address") != "") & (F.col("zip5") != "")
    labels_by_method = {
        "clean_up_tag": F.nullif("site_clean_id", F.lit("")),
        "address_and_zip": F.when(has_address_and_zip, F.concat("zip5", "address")),
        "entity": F.col("entity_id").cast("string"),
    }
    # A site with a null label for a method forms a singleton group.
    group_key = F.struct("label", F.when(F.col("label").isNull(), F.col("site_id")))
    contingency_table = (
        clean_sites(spark, data_dir, rules)
        .join(ground_truth, "site_id")
        .join(entity_members(spark, data_dir, rules), "site_id")
        .withColumns(labels_by_method)
        .unpivot(["site_id", "site_key"], list(labels_by_method), "method", "label")
        .groupBy("method", group_key.alias("group"), "site_key")
        .agg(F.count("*").cast("double").alias("sites"))
        .checkpoint()
    )

    # Precision measures site key agreement within each group; recall swaps the two roles.
    site_count = F.col("sites")
    sum_squares = F.col("squares")
    correct_pairs = F.sum(sum_squares - site_count)
    total_pairs = F.sum(site_count * site_count - site_count)
    precision, recall = [
        contingency_table.groupBy("method", group_col)
        .agg(
            F.sum(site_count).alias("sites"),
            F.sum(site_count * site_count).alias("squares"),
        )
        .groupBy("method")
        .agg(
            F.sum(site_count).cast("long").alias("linked_sites"),
            F.try_divide(correct_pairs, total_pairs).alias(f"pair_{metric}"),
            (F.sum(sum_squares / site_count) / F.sum(site_count)).alias(
                f"bcubed_{metric}"
            ),
        )
        for metric, group_col in (("precision", "group"), ("recall", "site_key"))
    ]
    return precision.join(recall, ["method", "linked_sites"])


def outvoted_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the resolved links whose site key differs from the majority key of their entity.

    An address score can't detect a wrong link to a similar address or a neighbouring tenant, but
    comparing it with the links entered for other records of the same entity can.
    """
    links = (
        resolved_links(
            spark, data_dir, rules, directory_prepare(spark, data_dir, rules)
        )
        .filter(F.col("row_ord").isNotNull())
        .select("outreach_id", "site_id", "site_key")
        .join(entity_members(spark, data_dir, rules), "site_id")
    )
    majority_keys = (
        links.groupBy("entity_id", "site_key")
        .count()
        .groupBy("entity_id")
        .agg(
            F.max_by("site_key", "count").alias("majority_key"),
            F.max("count").alias("majority_links"),
            F.sum("count").alias("entity_links"),
        )
        .filter(2 * F.col("majority_links") > F.col("entity_links"))
        .checkpoint()
    )
    return (
        links.join(majority_keys, "entity_id")
        .filter(F.col("site_key") != F.col("majority_key"))
        .select("outreach_id", "site_id", "site_key", *majority_keys.columns)
    )


JOBS = (cutoff_sweep, blocking_quality, grouping_quality, outvoted_links)
