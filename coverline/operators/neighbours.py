"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

Each group's space is split recursively, as in a k-d tree, until no cell holds more than a fixed
number of distinct vectors. Searching a vector's own cell first gives an upper bound on the distance
to its neighbours. Only the cells within that search radius (``reach``) are then probed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.scratch import materialize

_SITE_KEY = ["group", "vector"]
_CELL_KEY = ["group", "cell"]
_PROBES_PER_BATCH = 4096


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = 512
) -> DataFrame:
    """Find each point's ``k`` nearest other points in its group, by Euclidean distance and then id.

    ``points`` has the columns ``group``, an integer ``id``, and ``vector``. The result has
    ``group``, ``id``, ``place``, ``neighbour_id`` and ``distance``.
    """
    num_neighbours = k + 1  # A point is also its own nearest neighbour.
    if cell_size < num_neighbours:
        raise ValueError("A cell must have room for a point and its neighbours.")
    points = materialize(points.select("group", "id", "vector"))
    vectors, levels = _partition_into_cells(
        _deduplicate_vectors(points, num_neighbours), cell_size
    )

    candidates = _search_cells(vectors, vectors, num_neighbours)
    if levels:
        bounds = candidates.selectExpr(
            *_SITE_KEY, f"get(nearest, {k}).distance AS nearby"
        )
        probes = vectors.join(bounds, _SITE_KEY).selectExpr(
            *_SITE_KEY, "least(reach, nearby) AS reach"
        )
        candidates = _search_cells(
            materialize(_find_candidate_cells(probes, levels)), vectors, num_neighbours
        )

    neighbours = (
        _top_n_per_site(
            candidates.selectExpr(*_SITE_KEY, "inline(nearest)"),
            num_neighbours,
            "distance",
            "neighbour_id",
        )
        .groupBy(*_SITE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance, neighbour_id))) AS nearest"
            )
        )
    )
    top_k_sql = f"slice(filter(nearest, other -> other.neighbour_id != id), 1, {k})"
    return (
        points.join(neighbours, _SITE_KEY)
        .selectExpr("group", "id", f"posexplode({top_k_sql}) AS (rank, other)")
        .selectExpr(
            "group", "id", "rank + 1 AS place", "other.neighbour_id", "other.distance"
        )
    )


def _top_n_per_site(df: DataFrame, n: int, *order_cols: str) -> DataFrame:
    """Keep the top ``n`` rows per group and vector. Spark also applies this limit pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(*_SITE_KEY).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def _deduplicate_vectors(points: DataFrame, num_neighbours: int) -> DataFrame:
    """Return distinct vectors with their lowest ``ids``, which suffice as ties go to low ids."""
    return (
        _top_n_per_site(points, num_neighbours, "id")
        .groupBy(*_SITE_KEY)
        .agg(F.expr("collect_list(id) AS ids"))
        .selectExpr("*", "'' AS cell", "double('inf') AS reach")
    )


def _partition_into_cells(
    vectors: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each vector to a leaf ``cell``, and also return the splits at each tree level.

    An oversized cell is split at the mean of its widest axis. It holds enough neighbours for all
    its vectors, so its diagonal bounds their ``reach`` even if they end up in a nearly empty child.
    """
    levels: list[DataFrame] = []
    while True:
        vectors = materialize(vectors)
        splits = materialize(
            vectors.selectExpr(*_CELL_KEY, "posexplode(vector) AS (axis, x)")
            .groupBy(*_CELL_KEY, "axis")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("max(x) - min(x) AS width"),
                F.expr("if(avg(x) > min(x), least(avg(x), max(x)), max(x)) AS at"),
            )
            .filter(f"size > {cell_size}")
            .groupBy(*_CELL_KEY)
            .agg(
                F.expr("max(struct(width, axis, at)) AS cut"),
                F.expr("sqrt(sum(width * width)) AS diagonal"),
            )
        )
        if splits.isEmpty():
            return vectors, levels
        levels.append(splits)
        child_sql = "CASE WHEN cut IS NULL THEN '' WHEN vector[cut.axis] < cut.at THEN '0' ELSE '1' END"
        vectors = vectors.join(splits, _CELL_KEY, "left").selectExpr(
            *_SITE_KEY,
            "ids",
            f"cell || {child_sql} AS cell",
            "least(reach, diagonal) AS reach",
        )


def _find_candidate_cells(vectors: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree for each vector, taking both children when a split is within ``reach``."""
    children_sql = """CASE WHEN cut IS NULL THEN array('')
                     WHEN abs(vector[cut.axis] - cut.at) <= reach THEN array('0', '1')
                     WHEN vector[cut.axis] < cut.at THEN array('0') ELSE array('1') END"""
    probes = vectors.withColumn("cell", F.lit(""))
    for splits in levels:
        probes = (
            probes.join(splits, _CELL_KEY, "left")
            .selectExpr("*", f"explode({children_sql}) AS half")
            .selectExpr(*_SITE_KEY, "reach", "cell || half AS cell")
        )
    return probes


def _search_cells(
    probes: DataFrame, vectors: DataFrame, num_neighbours: int
) -> DataFrame:
    """For each probe, find the ``nearest`` points in the probed cell.

    A cell's probes are split into batches of bounded size, so a hot cell does not overload a task.
    The helpers are nested so they are pickled by value and executors need not install this package.
    """
    neighbour_type = pa.struct(
        [("distance", pa.float64()), ("neighbour_id", pa.int64())]
    )

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def find_nearest(
        block: np.ndarray, targets: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        sq_distances = sum(
            (block[:, [axis]] - column) ** 2 for axis, column in enumerate(targets.T)
        )
        rows = np.arange(len(block))
        distances = []
        indices = []
        for _ in range(count):
            indices.append(sq_distances.argmin(axis=1))
            distances.append(np.sqrt(sq_distances[rows, indices[-1]]))
            sq_distances[rows, indices[-1]] = np.inf
        return np.column_stack(distances), np.column_stack(indices)

    def search_cell(probe_table: pa.Table, cell_table: pa.Table) -> pa.Table:
        ids = cell_table["ids"].combine_chunks()
        id_order = np.argsort(ids.flatten().to_numpy())
        targets = to_matrix(cell_table)[ids.value_parent_indices().to_numpy()[id_order]]
        count = min(num_neighbours, len(targets))
        blocks = np.array_split(to_matrix(probe_table), 1 + len(probe_table) // 64)
        parts = zip(
            *(find_nearest(block, targets, count) for block in blocks), strict=True
        )
        distances, indices = (np.concatenate(part).ravel() for part in parts)
        fields = [distances, ids.flatten().take(id_order[indices])]
        offsets = np.arange(len(probe_table) + 1, dtype="int32") * count
        nearest = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=neighbour_type)
        )
        return probe_table.select(["group", "vector"]).append_column("nearest", nearest)

    group_type = vectors.schema["group"].dataType.simpleString()
    schema = f"""group {group_type}, vector array<double>,
                 nearest array<struct<distance double, neighbour_id bigint>>"""
    batch_counts = materialize(
        probes.groupBy(*_CELL_KEY).agg(
            F.expr(f"int(ceil(count(*) / {_PROBES_PER_BATCH})) AS shifts")
        )
    )
    salted_probes = probes.join(batch_counts, _CELL_KEY).selectExpr(
        *(f"{name} AS {name}" for name in (*_SITE_KEY, "cell")),
        "pmod(hash(vector), shifts) AS shift",
    )
    replicated = vectors.join(batch_counts, _CELL_KEY).selectExpr(
        "*", "explode(sequence(0, shifts - 1)) AS shift"
    )
    cogrouped = salted_probes.groupBy(*_CELL_KEY, "shift").cogroup(
        replicated.groupBy(*_CELL_KEY, "shift")
    )
    return cogrouped.applyInArrow(search_cell, schema)
