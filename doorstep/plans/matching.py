"""Jobs that match sites to the directory by address and explain the matches.

Jobs search and align once per distinct address and join back to the sites last, so their cost
scales with the number of distinct addresses rather than the number of records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.cleaning import is_barred, sub_region_or_default, score_to_tier
from doorstep.functions.comparison import (
    align_texts,
    difference_type,
    highlight_differences,
    similarity,
)
from doorstep.operators.similarity import (
    AddressIndex,
    best_matches,
    closest_pairs,
    similar_pairs,
)
from doorstep.plans.directory import (
    get_current_snapshot,
    directory_prepare,
    list_snapshot_names,
    load_snapshot_rows,
)
from doorstep.plans.sites import clean_sites, site_address_clean
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import (
    ensure_checkpoint_dir,
    new_output_dir,
    source_fingerprint,
)
from doorstep.sources.versioned import VersionedTable

# `address` and `is_tied` tell the next incremental update which matches it can reuse.
STORED_MATCHES_SCHEMA = """
    site_id bigint, site_key string, matched_address string, match_score double,
    old_site_key string, old_matched_address string, old_match_score double, change_type string,
    address string, is_tied boolean
"""

# The directory index keeps one row per address: the first in sheet order.
INDEXED_ROWS_SCHEMA = (
    "address string, row_ord bigint, site_key string, matched_zip string"
)


def _join_best_matches(sites: DataFrame, matches: DataFrame, rules: Rules) -> DataFrame:
    return sites.join(matches, "address", "left").select(
        "site_id",
        "address",
        "row_ord",
        "site_key",
        "matched_address",
        "matched_zip",
        F.coalesce("match_score", F.lit(0.0)).alias("match_score"),
        score_to_tier(F.col("match_score"), rules).alias("tier"),
    )


def site_best_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most similar directory address for each site, regardless of ZIP.

    Ties are broken by sheet order. A site with no match at or above the cutoff gets a score of 0
    and null match columns.
    """
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select(
        "address", "row_ord", "site_key", F.col("zip_code").alias("matched_zip")
    )
    return _join_best_matches(
        sites, best_matches(sites, directory, rules.cutoff), rules
    )


def directory_index(
    spark: SparkSession, data_dir: str, path: str, rules: Rules
) -> AddressIndex:
    """Refresh and return the address index of `directory_prepare` stored at `path`."""

    def load_deduplicated_rows() -> DataFrame:
        row = F.struct("row_ord", "site_key", F.col("zip_code").alias("matched_zip"))
        by_address = directory_prepare(spark, data_dir, rules).groupBy("address")
        return by_address.agg(F.min(row).alias("first")).select("address", "first.*")

    source_paths = [
        f"{data_dir}/{name}.parquet" for name in ("site_directory", "handling_codes")
    ]
    index = AddressIndex(spark, path, INDEXED_ROWS_SCHEMA, rules.cutoff)
    fingerprint = source_fingerprint(
        spark, source_paths, rules.snapshot_pattern, rules.barred_codes
    )
    index.refresh(load_deduplicated_rows, fingerprint)
    return index


def indexed_best_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `site_best_match` using `<output_dir>/directory_index` to speed up repeated runs.

    The directory's files are not read as long as they are unchanged. When a new snapshot arrives,
    signatures are computed only for the addresses that differ from the indexed snapshot.
    """
    output_dir = output_dir or new_output_dir(spark, "index")
    index = directory_index(spark, data_dir, f"{output_dir}/directory_index", rules)
    sites = site_address_clean(spark, data_dir, rules)
    return _join_best_matches(sites, index.best_matches(sites), rules)


def match_differences(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify and highlight what differs between each matched site and its directory address."""
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")
    differences = (
        best_matches(sites, directory, rules.cutoff)
        .withColumn("blocks", align_texts("address", "matched_address"))
        .select(
            "address",
            "matched_address",
            difference_type("blocks").alias("difference_type"),
            highlight_differences("blocks").alias("differences"),
        )
    )
    return sites.join(differences, "address").select("site_id", *differences.columns)


def match_zip_checks(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    similar_above: int = 85,
) -> DataFrame:
    """Compare the site and directory ZIPs of each match by similarity and by five-digit equality.

    The checks catch different things: 2134 is similar to 02134 but has no five-digit ZIP, and
    02134-1234 has the same five digits but isn't similar. Two missing ZIPs pass both checks.
    """
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select(
        "address",
        "row_ord",
        F.col("zip_code").alias("matched_zip"),
        F.col("zip5").alias("matched_zip5"),
    )
    return (
        sites.join(best_matches(sites, directory, rules.cutoff), "address")
        .withColumn("zip_score", similarity("zip_code", "matched_zip"))
        .select(
            "site_id",
            "zip_code",
            "matched_zip",
            "zip_score",
            (F.col("zip_score") > similar_above).alias("zip_similar"),
            (F.col("zip5") == F.col("matched_zip5")).alias("zip_match"),
        )
    )


def edit_patterns(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the substrings that differ between matched addresses, to suggest new cleaning rules."""
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")

    site_counts = sites.groupBy("address").agg(
        F.count("*").alias("sites"), F.min("site_id").alias("first_site_id")
    )
    edit_counts = (
        best_matches(sites, directory, rules.cutoff)
        .filter(F.col("address") != F.col("matched_address"))
        .select("address", F.inline(align_texts("address", "matched_address")))
        .filter((F.col("left") != "") | (F.col("right") != ""))
        .groupBy(
            "address",
            F.col("left").alias("site_piece"),
            F.col("right").alias("directory_piece"),
        )
        .agg(F.count("*").alias("per_site"))
    )
    return (
        edit_counts.join(site_counts, "address")
        .groupBy("site_piece", "directory_piece")
        .agg(
            F.sum(F.col("per_site") * F.col("sites")).alias("occurrences"),
            F.sum("sites").alias("sites"),
            F.min("first_site_id").alias("example_site_id"),
        )
    )


def similar_address_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all site/directory address pairs that meet the cutoff, with row counts per side."""
    ensure_checkpoint_dir(spark)
    site_counts = (
        site_address_clean(spark, data_dir, rules)
        .groupBy("address")
        .agg(F.count("*").alias("sites"))
    )
    directory_counts = (
        directory_prepare(spark, data_dir, rules)
        .groupBy("address")
        .agg(F.count("*").alias("directory_rows"))
        .checkpoint()
    )
    return (
        similar_pairs(site_counts, directory_counts, rules.cutoff)
        .withColumnRenamed("matched_address", "directory_address")
        .join(site_counts, "address")
        .join(
            directory_counts.withColumnRenamed("address", "directory_address"),
            "directory_address",
        )
        .select(
            "address", "directory_address", "match_score", "sites", "directory_rows"
        )
    )


def top_match_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, top: int = 3
) -> DataFrame:
    """Return up to `top` best-matching directory rows per site for manual review."""
    ensure_checkpoint_dir(spark)
    sites = site_address_clean(spark, data_dir, rules)

    # Only the first `top` rows per address can be candidates. Spark also applies a row number
    # limit before the shuffle, so a heavily duplicated address doesn't skew a single task.
    sheet_order_window = Window.partitionBy("address").orderBy("row_ord")
    candidate_rows = (
        directory_prepare(spark, data_dir, rules)
        .withColumn("place", F.row_number().over(sheet_order_window))
        .filter(F.col("place") <= top)
        .select("address", "row_ord", "site_key")
        .checkpoint()
    )
    candidate_window = Window.partitionBy("address").orderBy(
        F.desc("match_score"), "row_ord"
    )
    # Every matched address has a row, so any outscored by `top` others is pruned before the join.
    score_window = Window.partitionBy("address").orderBy(F.desc("match_score"))
    top_candidates = (
        similar_pairs(sites, candidate_rows, rules.cutoff, best=top)
        .withColumn("score_rank", F.rank().over(score_window))
        .filter(F.col("score_rank") <= top)
        .drop("score_rank")
        .join(
            candidate_rows.withColumnRenamed("address", "matched_address"),
            "matched_address",
        )
        .withColumn("candidate_rank", F.row_number().over(candidate_window))
        .filter(F.col("candidate_rank") <= top)
        .checkpoint()
    )
    return sites.join(top_candidates, "address").select(
        "site_id",
        "candidate_rank",
        "row_ord",
        "site_key",
        "matched_address",
        "match_score",
    )


def ambiguous_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return matches where sheet order broke a tie, with the first tied row in the site's ZIP."""
    ensure_checkpoint_dir(spark)
    sites = site_address_clean(spark, data_dir, rules)
    directory = directory_prepare(spark, data_dir, rules).checkpoint()
    best_pairs = closest_pairs(sites, directory, rules.cutoff)
    targets = directory.withColumnRenamed("address", "matched_address")

    key_counts = targets.groupBy("matched_address", "site_key").agg(
        F.count("*").alias("rows"), F.min("row_ord").alias("first_row")
    )
    ties = (
        best_pairs.join(key_counts, "matched_address")
        .groupBy("address", "match_score")
        .agg(
            F.sum("rows").alias("tied_rows"),
            F.count_distinct("site_key").alias("tied_keys"),
            F.min("first_row").alias("chosen_row_ord"),
        )
        .filter(F.col("tied_rows") > 1)
    )
    first_per_zip = (
        targets.filter(F.col("zip5") != "")
        .groupBy("matched_address", "zip5")
        .agg(F.min("row_ord").alias("first_row"))
    )
    same_zip_matches = (
        sites.select("address", "zip5")
        .distinct()
        .join(best_pairs, "address")
        .join(first_per_zip, ["matched_address", "zip5"])
        .groupBy("address", "zip5")
        .agg(F.min("first_row").alias("zip_row_ord"))
        .checkpoint()
    )
    zip_overrules = (F.col("zip_row_ord") != F.col("chosen_row_ord")).eqNullSafe(True)
    return (
        sites.join(ties, "address")
        .join(same_zip_matches, ["address", "zip5"], "left")
        .select(
            "site_id",
            "match_score",
            "tied_rows",
            "tied_keys",
            "chosen_row_ord",
            "zip_row_ord",
            zip_overrules.alias("zip_overrules"),
        )
    )


def excluded_site_hits(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sites whose best match in the unfiltered directory is barred, with their fallback.

    A fallback is usually a false positive, so these sites may be worked despite being barred.
    """
    ensure_checkpoint_dir(spark)
    sites = site_address_clean(spark, data_dir, rules)
    snapshot_rows = (
        load_snapshot_rows(
            spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
        )
        .select("address", "row_ord", "shcode")
        .checkpoint()
    )
    barred = is_barred("shcode", rules)

    barred_matches = best_matches(sites, snapshot_rows, rules.cutoff).filter(barred)
    fallbacks = best_matches(
        barred_matches, snapshot_rows.filter(~barred), rules.cutoff
    ).select(
        "address",
        F.col("row_ord").alias("fallback_row_ord"),
        F.col("match_score").alias("fallback_score"),
    )
    return (
        sites.join(
            barred_matches.join(fallbacks, "address", "left").checkpoint(), "address"
        )
        .select(
            "site_id",
            "row_ord",
            "shcode",
            "match_score",
            "fallback_row_ord",
            "fallback_score",
        )
        .fillna(0.0, ["fallback_score"])
    )


def new_site_candidates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, top: int = 100
) -> DataFrame:
    """Return each sub-region's top unmatched addresses by chart count, to add to the directory."""
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    sites = clean_sites(spark, data_dir, rules).filter(F.col("address") != "")
    directory = directory_prepare(spark, data_dir, rules).select("address", "row_ord")

    volume_window = Window.partitionBy("sub_region").orderBy(
        F.desc("charts"), F.desc("sites"), "first_site_id"
    )
    return (
        sites.join(best_matches(sites, directory, rules.cutoff), "address", "left_anti")
        .join(charts.groupBy("site_id").count(), "site_id", "left")
        .groupBy(
            sub_region_or_default("state", rules).alias("sub_region"), "address", "zip5"
        )
        .agg(
            F.count("*").alias("sites"),
            F.sum(F.coalesce("count", F.lit(0))).alias("charts"),
            F.min("site_id").alias("first_site_id"),
        )
        # The limit is applied per task before the shuffle, avoiding a full sort of each sub-region.
        .withColumn("region_rank", F.row_number().over(volume_window))
        .filter(F.col("region_rank") <= top)
        .select(
            "sub_region",
            "region_rank",
            "address",
            "zip5",
            "sites",
            "charts",
            "first_site_id",
        )
    )


def directory_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the matched workload per directory row, with zero counts for unmatched rows."""
    ensure_checkpoint_dir(spark)
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    sites = site_address_clean(spark, data_dir, rules).select("site_id", "address")
    directory = (
        directory_prepare(spark, data_dir, rules)
        .select("address", "row_ord", "site_key")
        .checkpoint()
    )
    matched_sites = sites.join(best_matches(sites, directory, rules.cutoff), "address")

    unlinked_counts = (
        outreaches.filter(F.col("linked_site_id").isNull())
        .groupBy(F.col("primary_site_id").alias("site_id"))
        .count()
    )
    site_totals = (
        matched_sites.join(unlinked_counts, "site_id", "left")
        .groupBy("row_ord")
        .agg(
            F.count("*").alias("sites"),
            F.count_distinct("address").alias("spellings"),
            F.sum("count").alias("unlinked_outreaches"),
            F.min("match_score").alias("lowest_score"),
        )
    )
    chart_totals = (
        charts.groupBy("site_id", "project_id")
        .count()
        .join(matched_sites, "site_id")
        .groupBy("row_ord")
        .agg(
            F.sum("count").alias("charts"),
            F.count_distinct("project_id").alias("projects"),
        )
    )
    count_cols = ["sites", "spellings", "unlinked_outreaches", "charts", "projects"]
    return (
        directory.join(site_totals, "row_ord", "left")
        .join(chart_totals, "row_ord", "left")
        .select("row_ord", "site_key", *count_cols, "lowest_score")
        .fillna(0, count_cols)
    )


def _update_best_matches(
    sites: DataFrame,
    stored_matches: DataFrame,
    old_rows: DataFrame,
    new_rows: DataFrame,
    cutoff: int,
) -> DataFrame:
    """Return each address's best match in `new_rows`, reusing `stored_matches` to `old_rows`.

    A stored match still outscores every other address in the old directory, so only added
    addresses need searching. That doesn't hold if the match was removed, or if it was tied, since
    the rows may have been reordered. Those site addresses, and new ones, need a full search.
    """
    known_addresses = (
        old_rows.select("address").distinct().withColumn("known", F.lit(True))
    )
    directory = (
        new_rows.groupBy("address")
        .agg(
            F.min("row_ord").alias("row_ord"),
            F.min_by("site_key", "row_ord").alias("site_key"),
        )
        .join(known_addresses, "address", "left")
        .checkpoint()
    )
    targets = directory.withColumnRenamed("address", "matched_address")
    is_match_removed = F.col("matched_address").isNotNull() & F.col("row_ord").isNull()
    previous_matches = (
        stored_matches.select("address", "matched_address", "match_score", "is_tied")
        .distinct()
        .join(targets, "matched_address", "left")
        .withColumn("afresh", F.col("is_tied") | is_match_removed)
    )
    addresses = (
        sites.select("address")
        .distinct()
        .join(previous_matches, "address", "left")
        .select("address", "matched_address", "match_score", "afresh")
        .fillna(True, ["afresh"])
        .checkpoint()
    )

    # Block on `afresh` to handle both groups in one search: added addresses are candidates for
    # both, and known addresses only for the group that needs a full search.
    blocking_keys = F.when(F.col("known"), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    candidates = directory.select("address", F.explode(blocking_keys).alias("afresh"))
    # An initial load has only one group; drop the other to avoid computing all signatures twice.
    candidates = candidates.join(
        F.broadcast(addresses.select("afresh").distinct()), "afresh", "left_semi"
    )
    reusable_matches = addresses.filter(
        ~F.col("afresh") & F.col("matched_address").isNotNull()
    )
    # `first` and `last` are the first and last of the top-scoring rows in sheet order.
    negated_score = -F.col("match_score")
    return (
        closest_pairs(addresses, candidates, cutoff, within=["afresh"])
        .unionByName(reusable_matches)
        .join(targets, "matched_address")
        .groupBy("address")
        .agg(
            F.min(
                F.struct(negated_score, "row_ord", "site_key", "matched_address")
            ).alias("first"),
            F.max(F.struct("match_score", "row_ord")).alias("last"),
        )
        .select(
            "address",
            "first.site_key",
            "first.matched_address",
            "last.match_score",
            (F.col("first.row_ord") != F.col("last.row_ord")).alias("is_tied"),
        )
        .checkpoint()
    )


def _find_changed_matches(
    sites: DataFrame, stored_matches: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Return the new or changed site rows to upsert, each including its previous match.

    A deleted site gets a null address, so that later updates don't reuse its match.
    """
    before = F.col("before")
    had_match = before["matched_address"].isNotNull()
    has_match = F.col("match_score").isNotNull()
    is_same_match = F.col("site_key").eqNullSafe(before["site_key"]) & (
        F.col("matched_address") == before["matched_address"]
    )
    change_type = (
        F.when(~had_match & ~has_match, "none")
        .when(~had_match, "gained")
        .when(~has_match, "lost")
        .when(is_same_match, "same")
        .otherwise("moved")
    )
    after = F.struct(
        "site_id",
        "site_key",
        "matched_address",
        F.coalesce("match_score", F.lit(0.0)).alias("match_score"),
        before["site_key"].alias("old_site_key"),
        before["matched_address"].alias("old_matched_address"),
        F.coalesce(before["match_score"], F.lit(0.0)).alias("old_match_score"),
        change_type.alias("change_type"),
        "address",
        F.coalesce("is_tied", F.lit(False)).alias("is_tied"),
    )
    return (
        sites.join(new_matches, "address", "left")
        .join(
            stored_matches.select("site_id", F.struct("*").alias("before")),
            "site_id",
            "full",
        )
        .withColumn("after", after)
        .filter(~F.col("after").eqNullSafe(before))
        .select("after.*")
    )


def incremental_rematch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update `<output_dir>/site_matches` to the current snapshot and report how matches changed.

    The result equals a full rematch, plus each site's previous match. A new table is first
    seeded from the previous snapshot to provide a baseline for comparison. Each snapshot is one
    version of the table, so reapplying it is a no-op. Stored matches are only valid for the rules
    that produced them; use a new output folder when the rules change.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_output_dir(spark, "matches")
    table = VersionedTable(
        spark, f"{output_dir}/site_matches", ["site_id"], STORED_MATCHES_SCHEMA
    )
    sites = site_address_clean(spark, data_dir, rules).select("site_id", "address")
    is_allowed = ~is_barred("shcode", rules)

    last_applied = table.latest_version()
    current_snapshot = get_current_snapshot(spark, data_dir, rules)
    if last_applied is None:
        pending_snapshots = list_snapshot_names(spark, data_dir, rules)[-2:]
    else:
        pending_snapshots = (
            [current_snapshot] if current_snapshot > last_applied else []
        )
    for snapshot in pending_snapshots:
        old_rows = load_snapshot_rows(
            spark, data_dir, [last_applied] if last_applied else []
        ).filter(is_allowed)
        new_rows = load_snapshot_rows(spark, data_dir, [snapshot]).filter(is_allowed)
        stored_matches = table.read()
        new_matches = _update_best_matches(
            sites, stored_matches, old_rows, new_rows, rules.cutoff
        )
        table.upsert(
            _find_changed_matches(sites, stored_matches, new_matches), version=snapshot
        )
        last_applied = snapshot
    return table.read().filter(F.col("address").isNotNull()).drop("address", "is_tied")


JOBS = (
    site_best_match,
    indexed_best_match,
    match_differences,
    match_zip_checks,
    edit_patterns,
    similar_address_pairs,
    top_match_candidates,
    ambiguous_matches,
    excluded_site_hits,
    new_site_candidates,
    directory_coverage,
    incremental_rematch,
)
