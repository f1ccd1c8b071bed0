"""Connected components for graphs with both long chains and high-degree nodes."""

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from doorstep.sources.storage import new_output_dir

# A single task can process a component of up to this many rows in seconds, with little memory.
SMALL_COMPONENT_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with the minimum node id in its `component`.

    In each round, every node picks as its leader the lowest-ranked of itself and its neighbours,
    and nodes with the same leader are contracted. Random ranks eliminate a constant fraction of
    the nodes per round, so even a long chain takes a logarithmic number of rounds
    (Bögeholz, Brand and Todor, 2020).

    Each round is written to Parquet. A checkpoint would retain the planner's size estimate, which
    each round's joins multiply until computing it takes longer than the round itself.
    """
    spark = edges.sparkSession
    output_dir = new_output_dir(spark, "components")
    a, b = F.col("a"), F.col("b")

    def get_rank(node: Column, round_no: int) -> Column:
        # Rank by id in the first rounds, which contracts a star around its minimum node in one step.
        return node if round_no < 2 else F.xxhash64(node, F.lit(round_no))

    contractions = []
    for round_no in itertools.count():
        edges_dir = f"{output_dir}/edges-{round_no}"
        leaders_dir = f"{output_dir}/leaders-{round_no}"
        ordered_edges = edges.select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        )
        observation = Observation()
        distinct_edges = ordered_edges.filter(a != b).distinct()
        distinct_edges.observe(observation, F.count("*").alias("edges")).write.parquet(
            edges_dir
        )
        edges = spark.read.schema(ordered_edges.schema).parquet(edges_dir)
        if observation.get["edges"] == 0:
            break

        candidate_leader = F.when(
            get_rank(a, round_no) < get_rank(b, round_no), a
        ).otherwise(b)
        leaders = (
            edges.select(
                F.explode(F.array(a, b)).alias("node"),
                candidate_leader.alias("luckier"),
            )
            .groupBy("node")
            .agg(
                F.min_by("luckier", get_rank(F.col("luckier"), round_no)).alias(
                    "leader"
                )
            )
        )
        leaders.write.parquet(leaders_dir)
        leaders = spark.read.schema(leaders.schema).parquet(leaders_dir)
        contractions.append(leaders)
        edges = (
            edges.join(leaders.toDF("a", "a_leader"), "a")
            .join(leaders.toDF("b", "b_leader"), "b")
            .select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))
        )

    # Propagate roots from the last (smallest) contraction back to the original nodes.
    roots = edges.toDF("node", "root").limit(0)
    for leaders in reversed(contractions):
        roots = leaders.join(
            roots.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", F.coalesce("root", "leader").alias("root"))
    roots = roots.checkpoint()
    component_ids = (
        roots.groupBy("root").agg(F.min("node").alias("component")).checkpoint()
    )
    return roots.join(component_ids, "root").select("node", "component")


def split_small_components(
    edges: DataFrame, src_col: str, dst_col: str, rows_per_edge: Column
) -> tuple[DataFrame, DataFrame]:
    """Split edges into those in small components, labelled with their `component`, and the rest.

    An algorithm that advances one step per Spark job is too slow on long chains, but a small
    component can be processed in a single task. `rows_per_edge` is the number of rows that an edge
    will expand to.
    """
    components = connected_components(edges.select(src_col, dst_col).toDF("a", "b"))
    labelled_edges = (
        edges.join(components.withColumnRenamed("node", src_col), src_col, "left")
        .withColumn("component", F.coalesce("component", src_col))
        .checkpoint()
    )
    large_components = (
        labelled_edges.groupBy("component")
        .agg(F.sum(rows_per_edge).alias("rows"))
        .filter(F.col("rows") > SMALL_COMPONENT_ROWS)
        .checkpoint()
    )
    return (
        labelled_edges.join(large_components, "component", "left_anti"),
        labelled_edges.join(large_components, "component", "left_semi").drop(
            "component"
        ),
    )
