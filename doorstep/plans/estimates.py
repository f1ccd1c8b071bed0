"""Fast estimates for planning and spot checks: sketches, sampling and approximate matching.

Charts far outnumber sites and are heavily skewed towards a few of them, so the jobs here
pre-aggregate charts per site before joining.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.cleaning import sub_region_or_default, score_to_tier
from doorstep.operators.similarity import best_matches
from doorstep.plans.directory import directory_prepare
from doorstep.plans.sites import clean_sites, site_address_clean
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import ensure_checkpoint_dir

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_best_match(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    edit_share: float = 0.8,
) -> DataFrame:
    """Match sites using far fewer candidates, at the cost of missing a few low-scoring matches.

    A match is guaranteed to be found if it needs at most `edit_share` of the edits that the cutoff
    allows. The defaults find every match scoring 88 or more, and about 98% of those between 85 and
    90, from a fifth of the candidates. Returned scores are exact, and a site's result doesn't
    depend on the other sites or on the size of the tables.
    """
    sites = site_address_clean(spark, data_dir, rules).filter(F.col("address") != "")
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")

    full_recall_cutoff = round(100 - edit_share * (100 - rules.cutoff))
    matches = best_matches(sites, directory, rules.cutoff, sure_from=full_recall_cutoff)
    return sites.join(matches, "address").select(
        "site_id", "row_ord", "matched_address", "match_score"
    )


def approx_project_reach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct sites and addresses referenced by each project's charts.

    The row with scope 'ALL' unions the per-project sketches, which avoids double counting and a
    second scan. Chart counts are exact.
    """
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    sites = site_address_clean(spark, data_dir, rules)

    per_project = (
        charts.filter(F.col("project_id").isNotNull())
        .groupBy("project_id", "site_id")
        .count()
        .join(sites, "site_id")
        .groupBy(F.col("project_id").cast("string").alias("scope"))
        .agg(
            F.sum("count").alias("charts"),
            F.hll_sketch_agg("site_id", SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.nullif("address", F.lit("")), SKETCH_BITS).alias(
                "addresses"
            ),
        )
    )
    overall = per_project.agg(
        F.lit("ALL").alias("scope"),
        F.sum("charts").alias("charts"),
        F.hll_union_agg("sites").alias("sites"),
        F.hll_union_agg("addresses").alias("addresses"),
    )
    return (
        per_project.unionByName(overall)
        .select(
            "scope",
            "charts",
            F.hll_sketch_estimate("sites").alias("approx_sites"),
            F.hll_sketch_estimate("addresses").alias("approx_addresses"),
        )
        .fillna(0)
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute match score quantiles per project, weighting each site by its chart count.

    A score is a ratio of two small lengths, so scores have low cardinality. Their histogram is
    exact and smaller than a quantile sketch would be.
    """
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")

    histogram = (
        charts.filter(F.col("project_id").isNotNull())
        .groupBy("project_id", "site_id")
        .count()
        .join(
            sites.join(best_matches(sites, directory, rules.cutoff), "address"),
            "site_id",
        )
        .groupBy("project_id", "match_score")
        .agg(F.sum("count").alias("charts"))
    )
    project_window = Window.partitionBy("project_id")
    cumulative_share = F.sum("charts").over(
        project_window.orderBy("match_score")
    ) / F.sum("charts").over(project_window)
    return (
        histogram.withColumn("share_so_far", cumulative_share)
        .groupBy("project_id")
        .agg(
            F.sum("charts").alias("charts"),
            *[
                F.min(
                    F.when(F.col("share_so_far") >= quantile, F.col("match_score"))
                ).alias(name)
                for name, quantile in QUANTILES.items()
            ],
        )
    )


def frequent_addresses(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_share: float = 0.001,
) -> DataFrame:
    """Find addresses with at least `min_share` of all charts, e.g. records offices or placeholders.

    Pre-aggregating per site shrinks the data enough to avoid a sketch, so the counts are exact.
    """
    ensure_checkpoint_dir(spark)
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    sites = site_address_clean(spark, data_dir, rules).filter(F.col("address") != "")

    per_address = (
        charts.groupBy("site_id")
        .count()
        .join(sites, "site_id")
        .groupBy("address")
        .agg(F.sum("count").alias("approx_charts"))
        .checkpoint()
    )
    total_charts = per_address.agg(F.sum("approx_charts")).first()[0] or 0
    return per_address.filter(
        F.col("approx_charts") / max(total_charts, 1) >= min_share
    ).withColumn("total_charts", F.lit(total_charts).cast("long"))


def tier_share_estimate(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    sample_size: int = 12_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each tier's share of the sites from a sample, without running the full match.

    The default size keeps the standard error of a share under half a percentage point for any
    number of sites. Sites are sampled by a hash of their id, so the sample doesn't depend on the
    file layout.
    """
    ensure_checkpoint_dir(spark)
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")
    total_sites = sites.count()

    scaled_hash = F.xxhash64("site_id", F.lit(seed)) / 2.0**64 + 0.5
    sample = (
        sites.filter(scaled_hash * total_sites <= sample_size)
        .groupBy("address")
        .count()
        .checkpoint()
    )
    num_sampled = sample.agg(F.sum("count")).first()[0] or 1
    shares = (
        sample.join(best_matches(sample, directory, rules.cutoff), "address", "left")
        .groupBy(
            F.coalesce(
                score_to_tier(F.col("match_score"), rules), F.lit("Unmatched")
            ).alias("tier")
        )
        .agg((F.sum("count") / num_sampled).alias("approx_share"))
    )
    return (
        spark.range(1)
        .select(F.explode(F.lit([*rules.tiers, "Unmatched"])).alias("tier"))
        .join(shares, "tier", "left")
        .fillna(0.0)
        .withColumn("total_sites", F.lit(total_sites).cast("long"))
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    per_stratum: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic sample of matches, stratified by sub-region and tier, for spot checks.

    `weight` is the number of matches that each sampled row represents.
    """
    sites = clean_sites(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")
    matches = sites.join(
        best_matches(sites, directory, rules.cutoff), "address"
    ).select(
        "site_id",
        sub_region_or_default("state", rules).alias("sub_region"),
        score_to_tier(F.col("match_score"), rules).alias("tier"),
        "match_score",
    )

    stratum_cols = ["sub_region", "tier"]
    stratum_sizes = matches.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    # The limit is applied per task before the shuffle, so no stratum is shuffled in full.
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64("site_id", F.lit(seed)), "site_id"
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        matches.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(*matches.columns, "stratum_size", weight.alias("weight"))
    )


JOBS = (
    approx_best_match,
    approx_project_reach,
    approx_score_quantiles,
    frequent_addresses,
    tier_share_estimate,
    review_sample,
)
