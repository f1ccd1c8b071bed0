"""Cluster near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Following Babenko and Lempitsky (2012), unit vectors are split into two halves with one codebook
each, and two codebooks of K codewords form a grid of K * K cells. A vector is assigned to its
nearest cell and probes cells in order of distance, until their distance exceeds that of the nearest
cell by more than the probe radius (`reach`).

1. Identical vectors are deduplicated, so each distinct vector is searched once.
2. The codebooks are fitted on a bounded sample. The probe radius is tuned to meet a target recall,
   which is measured by brute force.
3. A large group of near duplicates in the sample gets its own cell, a dense cluster (`crowds`): the
   vectors within half the threshold angle of its centroid. They are all linked, so they are counted
   without being compared. Any other vector close enough to link to a member probes the cluster.
4. Each vector is shuffled once to every block of cells that it probes. Oversized blocks are split
   into tiles.
5. Each tile verifies its candidates by exact cosine similarity. It emits a link count and a group
   representative (`leader`) per vector, never individual pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.vectors import as_lists, as_matrix, most_common_length, is_bounded
from doorstep.operators.graph import connected_components
from doorstep.operators.partitioning import split_hot_keys
from doorstep.sources.storage import materialize_to_storage

# Target number of distinct vectors per grid cell, unless the sample has too few rows per codeword
# for larger codebooks. Larger cells mean more computation and less replication in the shuffle.
CELL_ROWS = 256
SAMPLE_ROWS_PER_WORD = 8
KMEANS_STEPS = 8

# Approximate number of vector elements on each side of a tile. A block stores half as many.
TILE_ENTRIES = 4_000_000

# Distance and cosine matrices are computed this many rows at a time.
ROWS_PER_BATCH = 1_024

# The probe radius is a multiple of this step, in squared distance between unit vectors.
PROBE_RADIUS_STEP = 0.001

# Links within the sample that one of its first `ROWS_PER_BATCH` rows needs to seed a dense cluster.
DENSE_CLUSTER_MIN_LINKS = 20

# Safety margin on triangle inequality bounds, to allow for rounding errors.
FLOAT_TOLERANCE = 1e-9

TILE_COLUMNS = ("node", "copies", "vector", "visits", "home", "is_visitor")
LINKS_SCHEMA = pa.schema(dict.fromkeys(("node", "leader", "links"), pa.int64()))


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize non-zero vectors as doubles. Scaling first avoids overflow and underflow."""
    rows = as_matrix(vectors, dimensions).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _batch_slices(size: int) -> list[slice]:
    return [
        slice(start, start + ROWS_PER_BATCH) for start in range(0, size, ROWS_PER_BATCH)
    ]


def _excess_distances(rows: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to each codeword, minus that to its nearest codeword."""
    distances = (codebook**2).sum(axis=1) - 2 * rows @ codebook.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_codebook(
    rows: np.ndarray, max_codewords: int, min_spacing: float
) -> np.ndarray:
    """Run k-means with well-separated seeds, so near duplicates don't take up many codewords."""
    seeds = []
    is_candidate = np.ones(len(rows), bool)
    sq_norms = (rows**2).sum(axis=1)
    while len(seeds) < max_codewords and is_candidate.any():
        seeds.append(seed := is_candidate.argmax())
        is_candidate &= sq_norms + sq_norms[seed] - 2 * rows @ rows[seed] > min_spacing
        is_candidate[seed] = False
    codebook = rows[seeds]
    for _ in range(KMEANS_STEPS):
        parts = [
            _excess_distances(rows[batch], codebook).argmin(axis=1)
            for batch in _batch_slices(len(rows))
        ]
        labels = np.concatenate(parts)
        sums = np.zeros_like(codebook)
        np.add.at(sums, labels, rows)
        counts = np.bincount(labels, minlength=len(codebook))[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


def _dense_cluster_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroid of each large group of near duplicates in a sample."""
    centroids = [np.zeros((0, sample.shape[1]))]
    is_unassigned = np.ones(len(sample), bool)
    parts = [
        sample[:ROWS_PER_BATCH] @ sample[batch].T >= min_cosine
        for batch in _batch_slices(len(sample))
    ]
    for seed, is_linked in enumerate(np.hstack(parts)):
        if (
            is_unassigned[seed]
            and (members := is_linked & is_unassigned).sum() > DENSE_CLUSTER_MIN_LINKS
        ):
            mean = sample[members].mean(axis=0, keepdims=True)
            centroids.append(mean / np.linalg.norm(mean))
            is_unassigned &= ~members
    return np.vstack(centroids)


class MultiIndex(NamedTuple):
    """Two codebooks, a probe radius (`reach`), and the recall of sampled links at that radius.

    Grid cells are numbered in row-major order, followed by the dense clusters (`crowds`).
    """

    first: np.ndarray
    second: np.ndarray
    crowds: np.ndarray
    reach: float = 0.0
    recall: float = 1.0

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def grid_cells(self) -> int:
        return len(self.first) * len(self.second)

    def excesses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _excess_distances(rows[:, :half], self.first), _excess_distances(
            rows[:, half:], self.second
        )

    def steps_to_meet(
        self, left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
    ):
        """Return the fewest `PROBE_RADIUS_STEP`s for `left[a]` or `right[b]` to find the other."""
        halves = list(zip(self.excesses(left), self.excesses(right)))
        forward = sum(lhs[a, rhs.argmin(axis=1)[b]] for lhs, rhs in halves)
        backward = sum(rhs[b, lhs.argmin(axis=1)[a]] for lhs, rhs in halves)
        return np.ceil(np.minimum(forward, backward) / PROBE_RADIUS_STEP).astype(
            np.int64
        )

    def traverse(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the cells within their probe radius, nearest first.

        Uses the multi-sequence algorithm, vectorized over all rows: with both codebooks sorted by
        distance, the next cell is the nearest one on the frontier of those already probed.
        """
        excesses = self.excesses(rows)
        orders = [
            np.argsort(excess, axis=1, kind="stable")[
                :, : (excess <= self.reach).sum(axis=1).max()
            ]
            for excess in excesses
        ]
        first_dist, second_dist = [
            np.take_along_axis(*pair, axis=1) for pair in zip(excesses, orders)
        ]
        second_dist = np.column_stack([second_dist, np.full(len(rows), np.inf)])
        cursors = np.zeros(first_dist.shape, int)
        frontier = first_dist.copy()
        active = np.arange(len(rows))
        probe_rows = []
        cells = []
        while len(active):
            i = frontier[active].argmin(axis=1)
            in_radius = frontier[active, i] <= self.reach
            active, i = active[in_radius], i[in_radius]
            j = cursors[active, i]
            probe_rows.append(active)
            cells.append(orders[0][active, i] * len(self.second) + orders[1][active, j])
            cursors[active, i] += 1
            frontier[active, i] = first_dist[active, i] + second_dist[active, j + 1]
        return np.concatenate(probe_rows), np.concatenate(cells)

    def visits(self, rows: np.ndarray, min_cosine: float) -> pa.Array:
        """Return each row's assigned cell, followed by the other cells that it probes.

        Members of a dense cluster skip the grid, since any vector linked to one probes its cluster.
        """
        angle = math.acos(min_cosine)
        cosines = rows @ self.crowds.T
        is_member = (
            cosines.max(axis=1, initial=-1) >= math.cos(angle / 2) + FLOAT_TOLERANCE
        )
        near_rows, clusters = np.nonzero(
            cosines >= math.cos(1.5 * angle) - FLOAT_TOLERANCE
        )
        nearest_first = np.argsort(-cosines[near_rows, clusters])
        probe_rows, cells = self.traverse(rows)
        in_grid = ~is_member[probe_rows]
        probe_rows = np.concatenate([probe_rows[in_grid], near_rows[nearest_first]])
        cells = np.concatenate(
            [cells[in_grid], self.grid_cells + clusters[nearest_first]]
        )
        return as_lists(
            cells[np.argsort(probe_rows, kind="stable")], np.bincount(probe_rows)
        )


def _synthesize_threshold_neighbours(rows: np.ndarray, min_cosine: float) -> np.ndarray:
    """Rotate each row towards an adjacent row until its cosine to the original is `min_cosine`."""
    tangents = np.roll(rows, 1, axis=0) + np.random.default_rng(0).normal(
        0, 1e-4, rows.shape
    )
    tangents -= (tangents * rows).sum(axis=1, keepdims=True) * rows
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return min_cosine * rows + math.sqrt(1 - min_cosine**2) * tangents


def fit_index(
    vectors: DataFrame,
    num_vectors: int,
    min_cosine: float,
    target_recall: float,
    sample_rows: int,
    recall_queries: int,
) -> MultiIndex:
    """Fit an index for `num_vectors` distinct vectors of equal dimension, each with a `node` id.

    The probe radius must meet the target recall on two sets of pairs. The first is the true links
    of `recall_queries` sampled vectors, found by brute force against all rows. As those may be few,
    or all very close, the second is synthesized from the sample to lie exactly at `min_cosine`.
    """
    sample_key = F.xxhash64("vector")
    # Prefilter so that each task doesn't send a full-size sample to the driver.
    candidates = vectors.filter(
        F.pmod(sample_key, max(num_vectors // (2 * sample_rows), 1)) == 0
    )
    sampled = (
        candidates.select("node", "vector")
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    dimensions = len(sampled["vector"][0])
    sample = _normalize_vectors(sampled["vector"], dimensions)
    centroids = _dense_cluster_centroids(sample, min_cosine)
    # Training rows lie closer to the codewords than unseen rows do, so hold out a third.
    sample, training = sample[: len(sample) // 3 + 1], sample[len(sample) // 3 :]
    max_codewords = max(
        min(
            round(math.sqrt(num_vectors / CELL_ROWS)),
            len(training) // SAMPLE_ROWS_PER_WORD,
        ),
        1,
    )
    halves = np.hsplit(training, [dimensions // 2])
    index = MultiIndex(
        *[_fit_codebook(half, max_codewords, 2 - 2 * min_cosine) for half in halves],
        centroids,
    )

    neighbours = _synthesize_threshold_neighbours(sample, min_cosine)
    threshold_steps = []
    for batch in _batch_slices(len(sample)):
        idx = np.arange(len(sample[batch]))
        threshold_steps.append(
            index.steps_to_meet(sample[batch], neighbours[batch], idx, idx)
        )
    steps = np.quantile(np.concatenate(threshold_steps), target_recall, method="higher")

    queries = sample[:recall_queries]
    query_nodes = sampled["node"].to_numpy()[: len(queries)]

    def search_brute_force(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in record_batches:
            rows = _normalize_vectors(records["vector"], dimensions)
            nodes = records["node"].to_numpy()
            for batch in _batch_slices(len(rows)):
                not_self = query_nodes[:, None] != nodes[batch]
                a, b = np.nonzero((queries @ rows[batch].T >= min_cosine) & not_self)
                min_steps = index.steps_to_meet(queries, rows[batch], a, b)
                yield pa.record_batch(np.unique_counts(min_steps)._asdict())

    step_counts = vectors.select("node", "vector").mapInArrow(
        search_brute_force, "values long, counts long"
    )
    if histogram := sorted(step_counts.groupBy("values").sum("counts").collect()):
        min_steps, counts = np.array(histogram).T
        steps = max(
            steps, min_steps[np.argmax(counts.cumsum() >= target_recall * counts.sum())]
        )
        index = index._replace(
            recall=float(counts[min_steps <= steps].sum() / counts.sum())
        )
    return index._replace(reach=float(steps * PROBE_RADIUS_STEP))


def _union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run union-find on the pairs (a, b) in place, pointing each row at its set's lowest index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_tile(
    queries: pa.Table, indexed: pa.Table, dimensions: int, min_cosine: float
) -> pa.Table:
    """Compare a tile's query vectors with the vectors indexed in the cells that they probe.

    An indexed vector with `is_visitor` set also acts as a query. If two vectors probe each other's
    cell, their link is counted only where the smaller node id is the query.
    """
    if not len(indexed):
        return LINKS_SCHEMA.empty_table()
    tile = pa.concat_tables([indexed.sort_by("home"), queries]).combine_chunks()
    nodes, home_cells, copies = [
        tile[name].to_numpy() for name in ("node", "home", "copies")
    ]
    unit_vectors = _normalize_vectors(tile["vector"], dimensions)
    probes = tile["visits"].chunk(0)
    probe_rows = pc.list_parent_indices(probes).to_numpy()
    cells = probes.flatten().to_numpy()
    probe_idx = np.flatnonzero(tile["is_visitor"].to_numpy()[probe_rows])
    probe_idx = probe_idx[np.argsort(cells[probe_idx], kind="stable")]
    probe_rows = probe_rows[probe_idx]
    cells = cells[probe_idx]

    def has_reverse_probe(candidates: np.ndarray, query_rows: np.ndarray) -> np.ndarray:
        """Return a mask of whether each candidate (column) probes the cell of each query (row)."""
        query_cells, inverse = np.unique_inverse(home_cells[query_rows])
        candidate_probes = probes.take(candidates)
        cell_idx = (
            pc.index_in(candidate_probes.flatten(), pa.array(query_cells))
            .fill_null(-1)
            .to_numpy()
        )
        mask = np.zeros((len(query_cells) + 1, len(candidates)), bool)
        mask[cell_idx, pc.list_parent_indices(candidate_probes).to_numpy()] = True
        return mask[inverse]

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for cell, start, size in zip(
        *np.unique(home_cells[: len(indexed)], True, return_counts=True)
    ):
        cell_rows = np.arange(start, start + size)
        cell_queries = probe_rows[
            np.searchsorted(cells, cell) : np.searchsorted(cells, cell, "right")
        ]
        for candidates in (cell_rows[batch] for batch in _batch_slices(size)):
            for query_rows in (
                cell_queries[batch] for batch in _batch_slices(len(cell_queries))
            ):
                linked = (
                    unit_vectors[query_rows] @ unit_vectors[candidates].T >= min_cosine
                )
                linked &= nodes[query_rows, None] != nodes[candidates]
                has_link = linked.any(axis=1)
                if not has_link.any():
                    continue
                query_rows, linked = query_rows[has_link], linked[has_link]
                linked &= (
                    nodes[query_rows, None] < nodes[candidates]
                ) | ~has_reverse_probe(candidates, query_rows)
                link_counts[query_rows] += linked @ copies[candidates]
                link_counts[candidates] += copies[query_rows] @ linked
                a, b = np.nonzero(
                    linked & (roots[query_rows, None] != roots[candidates])
                )
                _union_groups(roots, query_rows[a], candidates[b])
    rows = np.flatnonzero(link_counts)
    return pa.table(
        [nodes[rows], nodes[roots[rows]], link_counts[rows]], schema=LINKS_SCHEMA
    )


def search_links(
    vectors: DataFrame, num_vectors: int, index: MultiIndex, min_cosine: float
) -> DataFrame:
    """Return each `node`'s link count and representative (`leader`) per tile or dense cluster."""
    dimensions = index.dimensions
    grid_width = len(index.second)

    @F.arrow_udf("array<long>")
    def get_probe_cells(column: pa.Array) -> pa.Array:
        rows = _normalize_vectors(column, dimensions)
        return pa.concat_arrays(
            [
                index.visits(rows[batch], min_cosine)
                for batch in _batch_slices(len(rows))
            ]
        )

    # Materialize so that both ends of a link see the same probe lists, even after a task retry.
    routed = vectors.select(
        "node", "copies", "vector", get_probe_cells("vector").alias("visits")
    )
    routed = materialize_to_storage(routed, "visits").withColumn(
        "home", F.col("visits")[0]
    )

    # A block is a contiguous range of cells in one grid row. Nearby cells mostly share a row, so a
    # vector is shuffled to far fewer blocks than cells.
    tile_rows = max(TILE_ENTRIES // dimensions, 1)
    block_width = math.ceil(
        grid_width / math.ceil(2 * num_vectors / len(index.first) / tile_rows)
    )

    def get_block(cell: Column) -> Column:
        return F.when(
            cell < index.grid_cells, cell - cell % grid_width % block_width
        ).otherwise(cell)

    in_cluster = F.col("home") >= index.grid_cells
    indexed = routed.withColumn("block", get_block(F.col("home")))

    # An unsplit block's vectors are already in its tile, so they needn't be sent again as queries.
    # Few blocks are split, and Spark broadcasts their list if its file is small.
    block_sizes = indexed.groupBy("block").count()
    oversized = block_sizes.filter(F.col("count") > tile_rows).select(
        "block", F.lit(True).alias("is_cut")
    )
    indexed = indexed.join(
        materialize_to_storage(oversized, "cut-blocks"), "block", "left"
    )
    is_unsplit = F.col("is_cut").isNull()
    other_blocks = F.array_except(F.transform("visits", get_block), F.array("block"))
    probe_blocks = F.when(in_cluster | is_unsplit, other_blocks).otherwise(
        F.array_append(other_blocks, F.col("block"))
    )
    queries = (
        indexed.withColumn("block", F.explode(probe_blocks))
        .withColumn(
            "visits", F.filter("visits", lambda cell: get_block(cell) == F.col("block"))
        )
        .withColumn("is_visitor", F.lit(True))
    )
    indexed = indexed.withColumn("is_visitor", is_unsplit & ~in_cluster)
    queries, indexed = [
        side.select("block", *TILE_COLUMNS) for side in (queries, indexed)
    ]
    queries, indexed = split_hot_keys(queries, indexed, "block", tile_rows=tile_rows)
    # A block with many queries spans several tiles; its own vectors are queries only in the first.
    indexed = indexed.withColumn(
        "is_visitor", F.col("is_visitor") & (F.col("tile") == 0)
    )

    def link_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _link_tile(left.cast(right.schema), right, dimensions, min_cosine)

    # Both sides share a lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    sides = [
        side.toDF(*side.columns).groupBy("block", "tile") for side in (queries, indexed)
    ]
    tile_links = (
        sides[0]
        .cogroup(sides[1])
        .applyInArrow(link_tile, "node long, leader long, links long")
    )

    # There are at most `ROWS_PER_BATCH` dense clusters, so their totals are safe to broadcast.
    members = routed.filter(in_cluster).select("home", "node", "copies")
    totals = members.groupBy("home").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("crowd_rows")
    )
    cluster_link_count = (F.col("crowd_rows") - F.col("copies")).alias("links")
    return tile_links.unionByName(
        members.join(F.broadcast(totals), "home").select(
            "node", "leader", cluster_link_count
        )
    )


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    target_recall: float = 0.98,
    sample_rows: int = 30_000,
    recall_queries: int = 500,
) -> DataFrame:
    """Link and cluster rows whose `embedding`s have a cosine similarity of at least `min_cosine`.

    There are no false positives. About `target_recall` of the pairs right at the threshold are
    found, and closer pairs are rarely missed. Only the codebooks and the probe radius depend on
    samples, of at most `sample_rows` and `recall_queries` distinct vectors. Every row is indexed
    and searched, and no cell or count is capped. Near duplicates that are too spread out to form a
    dense cluster take quadratic time to compare.

    Returns each row's `vec_id`, its `n_links` to other rows, the minimum id in its connected
    component as `component_id`, and the `recall` measured on the sampled queries (1 if they have no
    links). A vector gets no links if it is null, empty or zero, contains a null or non-finite
    element, or differs from the most common dimension among distinct vectors. Identical valid
    vectors are always linked, including duplicate rows. Ids need not be unique, and null ids are
    ignored when taking a component's minimum. Empty input returns no rows, and other columns are
    ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    vector = F.col("embedding")
    is_valid = is_bounded(vector) & (
        (F.array_min(vector) < 0) | (F.array_max(vector) > 0)
    )
    rows = embeddings.select("vec_id", F.when(is_valid, vector).alias("vector"))
    # Use a 128-bit hash as the join key back to the input rows, to avoid shuffling the vectors.
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    distinct_vectors = materialize_to_storage(
        rows.groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns({"digest": digest, "node": F.monotonically_increasing_id()}),
        "distinct-vectors",
    ).dropna(subset=["vector"])
    dimensions, num_vectors = most_common_length(distinct_vectors, "vector")
    if num_vectors == 0:
        singleton_cols = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias(
            "component_id"
        )
        return rows.select("vec_id", *singleton_cols, F.lit(1.0).alias("recall"))

    vectors = distinct_vectors.filter(F.size("vector") == dimensions)
    index = fit_index(
        vectors, num_vectors, min_cosine, target_recall, sample_rows, recall_queries
    )
    links = materialize_to_storage(
        search_links(vectors, num_vectors, index, min_cosine), "links"
    )
    components = connected_components(links.select("node", "leader").toDF("a", "b"))
    linked_vectors = materialize_to_storage(
        vectors.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("digest", "least_id", "n_links", "component"),
        "linked-vectors",
    )
    # Checkpoint because Spark can't apply skew join optimization directly on top of an aggregate.
    component_ids = (
        linked_vectors.groupBy("component")
        .agg(F.min("least_id").alias("component_id"))
        .checkpoint()
    )
    return (
        rows.select("vec_id", digest.alias("digest"))
        .join(linked_vectors.join(component_ids, "component"), "digest", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.lit(index.recall).alias("recall"),
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine threshold of 0.95 and flag each cluster's minimum id as kept.

    A row with a null id is kept only if every id in its cluster is null.
    """
    clusters = link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return clusters.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept"), "recall"
    )
