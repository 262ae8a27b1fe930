"""Approximate nearest neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

A router is a classifier trained on a balanced partition of a sample's k-NN graph. It assigns each row to a cell and
routes each query to its most probable cells. Large cells are split recursively, so the number of cells grows with
the table. A `cell` is identified by its path of branches from the root. Rows in leaf cells are reranked by exact
cosine similarity in tiles of bounded size, so skew from duplicate vectors adds tasks rather than enlarging them.

Input tables need `vec_id` and `embedding` columns; other columns are ignored. A row is dropped if its id is null,
or if its vector is null, empty or zero, or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Shorter vectors are treated as zero-padded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.llm import learning
from routeworks.llm.cosines import HIT_SCHEMA, Vectors, nearest
from routeworks.llm.documents import interim_steps, save_step
from routeworks.llm.vector_cells import Router, train_router
from routeworks.llm.words import offsets_from_counts

_ROOT_CELL_SQL = "CAST(array() AS array<int>) AS cell"
# A cell with a larger fraction of its parent's vectors holds some that no classifier can separate, so it is not split.
_MAX_CELL_FRACTION = 0.75

# Maps (rows, their branch rankings, router row) to the number of branches that each row follows.
BranchSelector = Callable[[pa.Table, np.ndarray, pa.Table], np.ndarray]


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    Each split builds a `degree`-nearest-neighbour graph over at most `sample_rows` vectors and partitions it into
    cells of `rows_per_cell`. The root is split first, then every cell with more than `leaf_rows` distinct vectors.

    At most `pilot_rows` pilot queries are searched by brute force over all rows, and probe counts are tuned to reach
    the target `recall` on them. Only the pilots are collected to the driver. Each side of a tile holds about
    `tile_numbers` vector components.
    """

    sample_rows: int = 16_384
    rows_per_cell: int = 64
    degree: int = 10
    pilot_rows: int = 512
    recall: float = 0.97
    tile_numbers: int = 1 << 20
    leaf_rows: int = 2048

    def __post_init__(self) -> None:
        sizes = (
            self.sample_rows,
            self.rows_per_cell,
            self.degree,
            self.pilot_rows,
            self.tile_numbers,
            self.leaf_rows,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "Sizes must be positive, and the recall above 0 and up to 1"
            )


@dataclass(frozen=True)
class VectorIndex:
    """The indexed `rows` with their `cell`, and the `routers` of the cells that are split at each level.

    Each router stores its `weights`, `biases` and branch `sizes`. `probes` is the number of branches to follow
    per router at each level, and `pilot_recall` is the resulting recall at `k` on the pilot queries.
    """

    rows: DataFrame
    routers: list[DataFrame]
    k: int
    probes: list[int]
    pilot_recall: float
    tile_rows: int


def build_index(
    vectors: DataFrame, k: int = 5, partitioning: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Train routers on samples, assign each valid row to a cell, and tune the number of probes per level."""
    with interim_steps(vectors.sparkSession) as materialize:
        rows = materialize(
            _filter_valid_vectors(vectors).selectExpr("*", _ROOT_CELL_SQL)
        )
        dim = rows.selectExpr("ifnull(max(size(embedding)), 1)").first()[0]
        tile_rows = max(partitioning.tile_numbers // dim, 1)
        leaf_dfs = []
        routers = []
        while not (
            level_routers := materialize(_fit_routers(rows, len(routers), partitioning))
        ).isEmpty():
            leaf_dfs.append(
                null_safe_join(
                    rows, level_routers.select("cell"), ["cell"], "left_anti"
                )
            )
            rows = materialize(
                _descend_one_level(
                    _route_vectors(rows, level_routers, _select_top_branch, tile_rows)
                )
            )
            routers.append(save_step(_add_branch_sizes(level_routers, rows)))
        rows = save_step(union_all(*leaf_dfs, rows))
        depths = _measure_probe_depths(
            rows, routers, k, partitioning.pilot_rows, tile_rows, materialize
        )

    # Split the allowed recall loss evenly across levels. A level that no pilot reached is probed exhaustively.
    level_recall = 1 - (1 - partitioning.recall) / max(len(routers), 1)
    probes = [
        (
            int(np.quantile(level[level > 0], level_recall, method="higher"))
            if level.any()
            else partitioning.sample_rows
        )
        for level in depths
    ]
    found = (depths.T <= probes).all(axis=1)
    return VectorIndex(
        rows, routers, k, probes, float(found.mean()) if found.size else 1.0, tile_rows
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's `k` nearest rows in its probed cells: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity, and ties go to the lower id. The row with the query's own
    id is excluded. Probing continues until a query has `k` candidates, so it gets fewer results only if the index
    is too small, and none if the index is empty.
    """
    k = index.k
    probed = get_probed_cells(index, queries)

    def rerank(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.table(nearest(Vectors.of(query_block), candidate_block, k))

    heights = _count_blocks_per_cell(probed, index.tile_rows, "height")
    widths = _count_blocks_per_cell(index.rows, index.tile_rows, "width")
    grids = save_step(heights.join(widths, "cell"))
    query_rows, candidates = (
        null_safe_join(side, grids, ["cell"], "inner") for side in (probed, index.rows)
    )
    query_rows = query_rows.selectExpr(
        *probed.columns,
        f"{_assign_block_sql('height')} AS down",
        f"{_explode_blocks_sql('width')} AS across",
    )
    candidates = candidates.selectExpr(
        *probed.columns,
        f"{_assign_block_sql('width')} AS across",
        f"{_explode_blocks_sql('height')} AS down",
    )
    tile_keys = ["cell", "across", "down"]
    hits = (
        query_rows.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(rerank, HIT_SCHEMA)
    )
    return _top_k_per_query(hits, k).select("query_id", "rank", "vec_id", "score")


def get_probed_cells(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return one row for each valid query and each leaf `cell` that it probes."""
    frontier = save_step(_filter_valid_vectors(queries).selectExpr("*", _ROOT_CELL_SQL))
    leaf_dfs = []
    for routers, probes in zip(index.routers, index.probes, strict=True):
        leaf_dfs.append(
            null_safe_join(frontier, routers.select("cell"), ["cell"], "left_anti")
        )
        routed = _route_vectors(
            frontier,
            routers,
            partial(_select_probe_branches, probes=probes, k=index.k),
            index.tile_rows,
        )
        frontier = _descend_one_level(save_step(routed))
    return union_all(*leaf_dfs, frontier)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    # Spark orders NaN above infinity.
    max_abs = "double(greatest(array_max(embedding), -array_min(embedding)))"
    has_no_nulls = (
        "vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)"
    )
    valid_rows = rows.filter(
        f"{has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )
    return aggregate(valid_rows, ["vec_id"], "min(embedding) AS embedding")


def _assign_sampling_keys(rows: DataFrame, salt: str, *group_columns: str) -> DataFrame:
    """Return one `vec_id` per distinct vector, with a hash-based sampling key in `draw`."""
    keyed = rows.selectExpr(
        "vec_id", *group_columns, f"{learning.draw(repr(salt), 'embedding')} AS draw"
    )
    return aggregate(keyed, [*group_columns, "draw"], "min(vec_id) AS vec_id")


def _fit_routers(rows: DataFrame, level: int, partitioning: IndexConfig) -> DataFrame:
    """Fit a router for each cell that needs splitting. Each task receives only slightly more than its sample."""
    max_samples = partitioning.sample_rows

    def fit_router(sample: pa.Table) -> pa.Table:
        points = Vectors.of(sample.sort_by("draw")[:max_samples]).units()
        router = train_router(
            points,
            max(len(points) // partitioning.rows_per_cell, 1),
            partitioning.degree,
        )
        weights, biases = (
            params.astype(float).ravel() for params in (router.weights, router.biases)
        )
        return pa.table(
            {"cell": sample["cell"][:1], "weights": [weights], "biases": [biases]}
        )

    keyed = _assign_sampling_keys(rows, "graph", "cell")
    cells = aggregate(keyed, ["cell"], "count(*) AS n_vectors")
    if level:
        share_sql = f"n_vectors / sum(n_vectors) OVER (PARTITION BY slice(cell, 1, {level - 1})) AS share"
        cells = cells.selectExpr("*", share_sql).filter(
            f"share <= {_MAX_CELL_FRACTION}"
        )
        cells = cells.filter(f"n_vectors > {partitioning.leaf_rows:d}")
    sampled = null_safe_join(keyed, cells, ["cell"], "inner").filter(
        f"draw * n_vectors < {1.1 * max_samples + 20}"
    )
    samples_by_cell = (
        sampled.select("vec_id", "draw").join(rows, "vec_id").groupBy("cell")
    )
    return samples_by_cell.applyInArrow(
        fit_router, "cell array<int>, weights array<double>, biases array<double>"
    )


def _add_branch_sizes(routers: DataFrame, rows: DataFrame) -> DataFrame:
    counts = aggregate(rows, ["cell"], "count(*) AS n_rows").selectExpr(
        "slice(cell, 1, size(cell) - 1) AS cell",
        "element_at(cell, -1) AS branch",
        "n_rows",
    )
    sizes = aggregate(
        counts, ["cell"], "map_from_entries(collect_list((branch, n_rows))) AS sizes"
    )
    sizes_array = expr("transform(biases, (bias, branch) -> ifnull(sizes[branch], 0))")
    return routers.join(sizes, "cell").withColumn("sizes", sizes_array)


def _route_vectors(
    rows: DataFrame, routers: DataFrame, select_branches: BranchSelector, tile_rows: int
) -> DataFrame:
    """Return the rows whose cell has a router, with their selected `branches` in descending order of probability."""
    columns = rows.columns

    def route_block(block: pa.Table, router_row: pa.Table) -> pa.Table:
        weights, biases = (
            _get_router_array(router_row, name) for name in ("weights", "biases")
        )
        ranking = Router(weights.reshape(-1, len(biases)), biases).ranking(
            Vectors.of(block).units()
        )
        counts = select_branches(block, ranking, router_row)
        selected = ranking[np.arange(len(biases)) < counts[:, None]]
        branches = pa.ListArray.from_arrays(
            offsets_from_counts(counts).astype(np.int32), selected
        )
        return block.select(columns).append_column("branches", branches)

    block_counts = _count_blocks_per_cell(rows, tile_rows, "blocks").join(
        routers, "cell", "left_semi"
    )
    salted = null_safe_join(rows, block_counts, ["cell"], "inner").selectExpr(
        *columns, f"{_assign_block_sql('blocks')} AS block"
    )
    replicas = null_safe_join(routers, block_counts, ["cell"], "inner").selectExpr(
        "*", f"{_explode_blocks_sql('blocks')} AS block"
    )
    schema = StructType(
        [*rows.schema.toNullable(), *StructType.fromDDL("branches array<int>")]
    )
    return (
        salted.groupBy("cell", "block")
        .cogroup(replicas.groupBy("cell", "block"))
        .applyInArrow(route_block, schema)
    )


def _get_router_array(router: pa.Table, name: str) -> np.ndarray:
    return router[name][0].values.to_numpy()


def _select_top_branch(
    rows: pa.Table, ranking: np.ndarray, router: pa.Table
) -> np.ndarray:
    return np.ones(len(rows), int)


def _select_probe_branches(
    rows: pa.Table, ranking: np.ndarray, router: pa.Table, probes: int, k: int
) -> np.ndarray:
    """Select `probes` branches, or more if needed to cover `k` neighbours excluding the query itself."""
    sizes = _get_router_array(router, "sizes")[ranking]
    return (
        (sizes.cumsum(axis=1) - sizes <= k)
        .sum(axis=1)
        .clip(min(probes, ranking.shape[1]))
    )


def _select_through_target_branch(
    rows: pa.Table, ranking: np.ndarray, router: pa.Table
) -> np.ndarray:
    return (ranking == rows["branch"].to_numpy()[:, None]).argmax(axis=1) + 1


def _descend_one_level(routed: DataFrame) -> DataFrame:
    exploded = routed.selectExpr("*", "explode(branches) AS branch")
    return exploded.selectExpr(
        "vec_id", "embedding", "array_append(cell, branch) AS cell"
    )


def _measure_probe_depths(
    rows: DataFrame,
    routers: list[DataFrame],
    k: int,
    max_pilots: int,
    tile_rows: int,
    materialize: Materializer,
) -> np.ndarray:
    """Return the probes needed at each level to reach each true neighbour of a pilot, or 0 below its leaf cell."""
    pilot_ids = _assign_sampling_keys(rows, "pilot").orderBy("draw").limit(max_pilots)
    pilots = materialize(
        rows.join(broadcast(pilot_ids), "vec_id").select("vec_id", "embedding")
    )
    pilot_vectors = Vectors.of(pilots.toArrow())

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (nearest(pilot_vectors, batch, k) for batch in batches)

    ground_truth = _top_k_per_query(
        rows.drop("cell").mapInArrow(search_exact, HIT_SCHEMA), k
    )
    target_cells = rows.join(broadcast(ground_truth), "vec_id").selectExpr(
        "query_id AS vec_id", "cell AS home"
    )
    pairs = materialize(
        target_cells.join(pilots, "vec_id").withColumn(
            "pair", monotonically_increasing_id()
        )
    )
    pair_ids = np.sort(pairs.select("pair").toArrow()["pair"].to_numpy())
    depths = np.zeros((len(routers), len(pair_ids)), int)
    for level, level_routers in enumerate(routers):
        level_pairs = pairs.selectExpr(
            "*", f"slice(home, 1, {level}) AS cell", f"get(home, {level}) AS branch"
        )
        routed = _route_vectors(
            level_pairs, level_routers, _select_through_target_branch, tile_rows
        )
        pair_depths = routed.selectExpr("pair", "size(branches) AS depth").toArrow()
        depths[level, pair_ids.searchsorted(pair_depths["pair"].to_numpy())] = (
            pair_depths["depth"].to_numpy()
        )
    return depths


def _count_blocks_per_cell(rows: DataFrame, tile_rows: int, alias: str) -> DataFrame:
    return aggregate(rows, ["cell"], f"ceil(count(*) / {tile_rows}) AS {alias}")


def _assign_block_sql(count_column: str) -> str:
    return f"pmod(hash(vec_id), {count_column})"


def _explode_blocks_sql(count_column: str) -> str:
    return f"explode(sequence(0, {count_column} - 1))"


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Keep each query's top `k` hits. Spark also limits before the shuffle, so a task sends at most `k` per query."""
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("*", rank_sql).filter(f"rank <= {k:d}")
