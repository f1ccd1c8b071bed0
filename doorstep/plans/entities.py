"""Entity resolution for site records: clustering, merging and link propagation.

These are graph jobs. Records that share a value are joined through that value rather than
pairwise, so a records office with a million spellings forms a star instead of a clique. Each
iteration is persisted to shared storage, which truncates lineage and tolerates executor loss.
"""

import itertools
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import clean_phone_number, strip_space
from doorstep.operators.graph import connected_components, split_small_components
from doorstep.operators.similarity import similarity_self_join
from doorstep.plans.directory import directory_prepare
from doorstep.plans.links import resolved_links
from doorstep.plans.sites import clean_sites, site_address_clean
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import ensure_checkpoint_dir, new_output_dir, replacing

# Link propagation usually converges within this many hops. If not, small components are split off
# at this interval and each is finished in a single pass.
HOPS_BETWEEN_SPLITS = 8

REACHED_SITES_SCHEMA = "site_id bigint, least_key string, greatest_key string, hops int"

# Tables that reference a site: table -> (foreign key column, count column in `site_merge` output).
SITE_REFERENCES = {
    "outreaches": ("primary_site_id", "outreach_rows"),
    "project_sites": ("site_id", "project_site_rows"),
    "site_contacts": ("site_id", "contact_rows"),
    "charts": ("site_id", "chart_rows"),
}


def address_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, cutoff: int = 95
) -> DataFrame:
    """Cluster the sites in each ZIP whose addresses match, directly or transitively.

    The cluster id is the smallest site id in the cluster. Sites without a five-digit ZIP are
    compared with each other, and a site without an address forms a singleton cluster.
    """
    ensure_checkpoint_dir(spark)
    sites = site_address_clean(spark, data_dir, rules)
    distinct_addresses = (
        sites.filter(F.col("address") != "")
        .groupBy("zip5", "address")
        .agg(F.min("site_id").alias("node"), F.count("*").alias("sites"))
        .checkpoint()
    )
    nodes = distinct_addresses.select("zip5", "address", "node")
    edges = (
        similarity_self_join(distinct_addresses, cutoff, within=["zip5"])
        .join(nodes.toDF("zip5", "address", "a"), ["zip5", "address"])
        .join(nodes.toDF("zip5", "matched_address", "b"), ["zip5", "matched_address"])
    )

    members = (
        distinct_addresses.join(connected_components(edges), "node", "left")
        .withColumn("cluster_id", F.coalesce("component", "node"))
        .checkpoint()
    )
    clusters = members.groupBy("cluster_id").agg(
        F.sum("sites").alias("cluster_size"), F.count("*").alias("spellings")
    )
    return (
        sites.join(
            members.join(clusters.checkpoint(), "cluster_id"),
            ["zip5", "address"],
            "left",
        )
        .withColumn("cluster_id", F.coalesce("cluster_id", "site_id"))
        .select("site_id", "cluster_id", "cluster_size", "spellings")
        .fillna(1, ["cluster_size", "spellings"])
    )


def _site_link_keys(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return one row per site and shared link key (`tie`), with the smallest site id for that key.

    A link key is a clean-up tag, an address with its ZIP, or the phone number of any contact.
    """
    ensure_checkpoint_dir(spark)
    contacts = spark.read.schema(schemas.SITE_CONTACTS_SCHEMA).parquet(
        f"{data_dir}/site_contacts.parquet"
    )
    sites = clean_sites(spark, data_dir, rules)

    tag_key = F.when(
        F.col("site_clean_id") != "", F.concat(F.lit("tag:"), "site_clean_id")
    )
    address_key = F.when(
        (F.col("address") != "") & (F.col("zip5") != ""),
        F.concat(F.lit("place:"), "zip5", "address"),
    )
    phone_keys = (
        contacts.select(
            "site_id",
            F.concat(F.lit("phone:"), clean_phone_number("phone")).alias("tie"),
        )
        .dropna()
        .distinct()
        .join(sites, "site_id", "left_semi")
    )
    link_keys = (
        sites.select("site_id", F.explode(F.array(tag_key, address_key)).alias("tie"))
        .filter(F.col("tie").isNotNull())
        .unionByName(phone_keys)
        .checkpoint()
    )
    shared_keys = (
        link_keys.groupBy("tie")
        .agg(F.min("site_id").alias("first_site_id"), F.count("*").alias("sites"))
        .filter(F.col("sites") > 1)
        .checkpoint()
    )
    return link_keys.join(shared_keys, "tie").select("site_id", "tie", "first_site_id")


def entity_members(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return every site with its `entity_id`."""
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    edges = (
        _site_link_keys(spark, data_dir, rules)
        .select("site_id", "first_site_id")
        .toDF("a", "b")
    )
    return (
        sites.join(
            connected_components(edges), F.col("site_id") == F.col("node"), "left"
        )
        .select("site_id", F.coalesce("component", "site_id").alias("entity_id"))
        .checkpoint()
    )


def site_entities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve sites into entities by transitively matching clean-up tags, addresses and phones.

    The entity id is its smallest site id. A site with no shared link key forms a singleton entity.
    """
    members = entity_members(spark, data_dir, rules)
    sizes = (
        members.groupBy("entity_id").agg(F.count("*").alias("entity_size")).checkpoint()
    )
    return members.join(sizes, "entity_id").select(
        "site_id", "entity_id", "entity_size"
    )


def golden_site_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one golden record for each entity of `site_entities`.

    Each field takes its most frequent non-empty value, with ties broken by smallest site id. Writes
    and returns `<output_dir>/golden_records`, and writes `<output_dir>/site_to_entity`.
    """
    output_dir = output_dir or new_output_dir(spark, "entities")
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    members = entity_members(spark, data_dir, rules)

    fields = {
        "site_name": F.lower(strip_space("site_name")),
        "address": F.col("address"),
        "city": F.lower(strip_space("city")),
        "state": F.upper(strip_space("state")),
        "zip5": F.col("zip5"),
    }
    most_frequent_values = (
        clean_sites(spark, data_dir, rules)
        .withColumns(fields)
        .join(members, "site_id")
        .unpivot(["entity_id", "site_id"], list(fields), "field", "value")
        .filter(F.col("value") != "")
        .groupBy("entity_id", "field", "value")
        .agg(F.struct(-F.count("*"), F.min("site_id")).alias("standing"))
        .groupBy("entity_id")
        .agg(
            *[
                F.min_by(
                    "value", F.when(F.col("field") == name, F.col("standing"))
                ).alias(name)
                for name in fields
            ]
        )
    )
    records = (
        members.join(charts.groupBy("site_id").count(), "site_id", "left")
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("sites"),
            F.sum(F.coalesce("count", F.lit(0))).alias("charts"),
        )
        .join(most_frequent_values, "entity_id", "left")
    )

    members.write.mode("overwrite").parquet(f"{output_dir}/site_to_entity")
    records.write.mode("overwrite").parquet(f"{output_dir}/golden_records")
    return spark.read.schema(records.schema).parquet(f"{output_dir}/golden_records")


def site_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate sites to one survivor per entity of `site_entities` and remap foreign keys to it.

    Writes new copies of sites, outreaches, project_sites, site_contacts and charts to
    `<output_dir>/merged`, plus `removed_sites.parquet`, which maps removed sites to survivors. The
    directory is published only after all six are written. Project sites and contacts are
    deduplicated after remapping. Returns each survivor with its referencing row count per table.
    """
    output_dir = output_dir or new_output_dir(spark, "merge")
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    removed_sites = (
        entity_members(spark, data_dir, rules)
        .filter(F.col("site_id") != F.col("entity_id"))
        .toDF("removed_id", "survivor_id")
    )

    merged_dir = f"{output_dir}/merged"
    with replacing(spark, merged_dir) as staging_dir:
        removed_sites.write.parquet(f"{staging_dir}/removed_sites.parquet")
        survivors = sites.join(
            removed_sites, F.col("site_id") == F.col("removed_id"), "left_anti"
        )
        survivors.write.parquet(f"{staging_dir}/sites.parquet")
        for table, (foreign_key, _) in SITE_REFERENCES.items():
            df = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
                f"{data_dir}/{table}.parquet"
            )
            remapped = (
                df.join(
                    removed_sites, F.col(foreign_key) == F.col("removed_id"), "left"
                )
                .withColumn(foreign_key, F.coalesce("survivor_id", foreign_key))
                .select(*df.columns)
            )
            if table in ("project_sites", "site_contacts"):
                remapped = remapped.distinct()
            remapped.write.parquet(f"{staging_dir}/{table}.parquet")

    result = (
        spark.read.schema(schemas.SITES_SCHEMA)
        .parquet(f"{merged_dir}/sites.parquet")
        .select("site_id")
    )
    tables_to_count = {
        "removed_sites": ("survivor_id", "merged_sites"),
        **SITE_REFERENCES,
    }
    for table, (foreign_key, count_col) in tables_to_count.items():
        references = spark.read.schema(f"{foreign_key} bigint").parquet(
            f"{merged_dir}/{table}.parquet"
        )
        counts = references.groupBy(foreign_key).count().toDF("site_id", count_col)
        result = result.join(counts, "site_id", "left")
    return result.fillna(0)


def _propagate_within_component(ties: pa.Table) -> pa.Table:
    """Finish `link_propagation` in memory for a small component, counting `hops` from its seeds."""
    link_keys_by_site = defaultdict(list)
    sites_by_link_key = defaultdict(set)
    encoded_link_keys = ties["tie"].combine_chunks().dictionary_encode().indices
    for site_id, link_key in zip(
        ties["site_id"].to_numpy().tolist(), encoded_link_keys.to_numpy().tolist()
    ):
        link_keys_by_site[site_id].append(link_key)
        sites_by_link_key[link_key].add(site_id)
    seeds = (
        ties.select(["site_id", "least_key", "greatest_key"]).drop_null().to_pydict()
    )
    frontier = dict(
        zip(seeds["site_id"], zip(seeds["least_key"], seeds["greatest_key"]))
    )

    rows, visited, hops = [], set(frontier), 0
    while frontier:
        site_keys_by_link_key, site_keys_by_site = defaultdict(list), defaultdict(list)
        for site_id, keys in frontier.items():
            for link_key in link_keys_by_site[site_id]:
                site_keys_by_link_key[link_key] += keys
        for link_key, keys in site_keys_by_link_key.items():
            key_range = min(keys), max(keys)
            for site_id in sites_by_link_key[link_key] - visited:
                site_keys_by_site[site_id] += key_range
        frontier = {
            site_id: (min(keys), max(keys))
            for site_id, keys in site_keys_by_site.items()
        }
        visited.update(frontier)
        hops += 1
        rows += [(site_id, *keys, hops) for site_id, keys in frontier.items()]
    row_type = pa.struct(
        {
            "site_id": pa.int64(),
            "least_key": pa.string(),
            "greatest_key": pa.string(),
            "hops": pa.int32(),
        }
    )
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def link_propagation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each reachable site its nearest resolved link in the `site_entities` graph.

    If equidistant links have different site keys, the site takes the smallest and is `contested`.
    Runs a multi-source breadth-first search from all linked sites, one hop per iteration. Only the
    minimum and maximum site keys are propagated, which is enough to pick a key and detect
    conflicts. Link keys are checkpointed once, and each iteration writes only newly visited sites.
    """
    work_dir = new_output_dir(spark, "propagation")
    frontier = (
        resolved_links(
            spark, data_dir, rules, directory_prepare(spark, data_dir, rules)
        )
        .filter(F.col("row_ord").isNotNull() & F.col("address").isNotNull())
        .groupBy("site_id")
        .agg(
            F.min("site_key").alias("least_key"),
            F.max("site_key").alias("greatest_key"),
        )
        .checkpoint()
    )
    key_range = [
        F.min("least_key").alias("least_key"),
        F.max("greatest_key").alias("greatest_key"),
    ]

    link_keys = _site_link_keys(spark, data_dir, rules).checkpoint()
    frontiers, component_results = [], []
    for hops in itertools.count():
        frontiers.append(frontier.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            break

        if hops and (hops + 1) % HOPS_BETWEEN_SPLITS == 0:
            visited = reduce(
                DataFrame.unionByName, frontiers[-HOPS_BETWEEN_SPLITS - 1 : -1]
            )
            remaining = link_keys.join(visited, "site_id", "left_anti")
            small_components, link_keys = split_small_components(
                remaining, "site_id", "first_site_id", F.lit(1)
            )
            small_components = small_components.join(frontier, "site_id", "left")
            seeded = (
                small_components.filter(F.col("least_key").isNotNull())
                .select("component")
                .distinct()
            )
            component_results.append(
                small_components.join(seeded, "component", "left_semi")
                .groupBy("component")
                .applyInArrow(_propagate_within_component, REACHED_SITES_SCHEMA)
                .withColumn("hops", F.col("hops") + hops)
            )

        # An already visited neighbour can only be in the current or the previous frontier.
        messages = (
            link_keys.join(frontier, "site_id")
            .groupBy("tie")
            .agg(*key_range)
            .checkpoint()
        )
        next_frontier = (
            link_keys.join(messages, "tie")
            .groupBy("site_id")
            .agg(*key_range)
            .join(reduce(DataFrame.unionByName, frontiers[-2:]), "site_id", "left_anti")
        )
        next_frontier.write.parquet(f"{work_dir}/ring-{hops + 1}")
        frontier = spark.read.schema(next_frontier.schema).parquet(
            f"{work_dir}/ring-{hops + 1}"
        )

    return reduce(DataFrame.unionByName, frontiers + component_results).select(
        "site_id",
        "hops",
        F.col("least_key").alias("site_key"),
        (F.col("least_key") != F.col("greatest_key")).alias("contested"),
    )


JOBS = (
    address_clusters,
    site_entities,
    golden_site_records,
    site_merge,
    link_propagation,
)
