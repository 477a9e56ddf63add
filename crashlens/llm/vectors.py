"""Near-duplicate vectors by spherical k-means cells.

Unit vectors are assigned to the nearest of a set of centres. Two vectors with a
cosine of 0.95 or more usually share a cell; where they don't, both lie close to
the border of their cells. A vector near a border therefore also visits the
cells behind it. Within a cell, cosines are computed as blocked matrix products.

No link is missed: unit vectors with a cosine of c are sqrt(2 - 2c) apart, and
the distances of both to the border between their cells add up to at most that.
So at least one of them lies within half of it and visits the other's cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shipping import ship_package
from crashlens.operators.components import connected_components
from crashlens.operators.lineage import cut_lineage
from crashlens.sources.tables import read_table

LEAST_COSINE = 0.95
CELL_VECTORS = 1000
#: Centres are fitted on a sample of at most so many vectors, and are at most a sixteenth as many.
FITTED_VECTORS = 32_768
BLOCK_VECTORS = 2000


def fit_centres(sample: np.ndarray, count: int, rounds: int = 6, seed: int = 5) -> np.ndarray:
    """Spherical k-means: unit centres, each the direction of the sum of its vectors."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(nearest[order]) > 0))
        centres = centres.copy()
        centres[nearest[order][firsts]] = np.add.reduceat(sample[order], firsts)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the other cells that it visits.

    Of two vectors with a cosine of ``least`` or more in different cells, at
    least one visits the cell of the other.
    """
    border = np.sqrt(max(2 - 2 * least, 0)) / 2 + 1e-6  # more than rounding can take away
    closeness = vectors @ centres.T
    own = np.argmax(closeness, axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    visits = closeness[np.arange(len(vectors)), own][:, None] - closeness <= border * apart[own]
    visits[np.arange(len(vectors)), own] = False
    return own, visits


def local_links(linked: np.ndarray) -> np.ndarray:
    """For a square table of links, each row's smallest row reachable through them."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(left: dict, right: dict | None, cell: int, least: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Linked copies of each vector of two blocks, or of one with itself, and links that join their components.

    The vectors on the left are at home in ``cell``.
    """
    same = right is None
    right = left if same else right
    linked = left["v"] @ right["v"].T >= least
    if same:
        np.fill_diagonal(linked, False)
    elif (right["own"] < cell).any():
        # Where both visit each other, they are linked in the lower cell only.
        rows, others = np.nonzero(linked)
        own = right["own"][others]
        twice = (own < cell) & (left["visits"][rows, own // 8] >> (7 - own % 8) & 1 == 1)
        linked[rows[twice], others[twice]] = False
    counts = [np.stack([left["id"], linked @ right["copies"]])]
    if not same:
        counts.append(np.stack([right["id"], linked.T @ left["copies"]]))
    some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    ids = left["id"][some] if same else np.concatenate([left["id"][some], right["id"][others]])
    part = linked[np.ix_(some, others)]
    if not same:
        part = np.block([[np.zeros((len(some), len(some)), bool), part], [part.T, np.zeros((len(others),) * 2, bool)]])
    return counts, [np.stack([ids, ids[local_links(part)]])] if len(ids) else []


def _distinct_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Valid vectors, equal ones as one row: the smallest ``id`` and the number of ``copies``."""
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(usable & F.exists("vector", lambda x: x != 0))
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = LEAST_COSINE
) -> DataFrame:
    """One row per vector: links to others with a cosine of ``least`` or more, and its component.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by
    links) and ``kept`` (true for that one vector of a component). Vectors that
    are null, empty, zero or hold null or non-finite numbers link with nothing,
    and vectors link only with those of equal length. Ids must differ; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    distinct = cut_lineage(_distinct_vectors(vectors, id_column, vector_column))
    sizes = distinct.groupBy(F.size("vector").alias("length")).count().collect()
    counts, links = [], []
    for length, number in sorted(map(tuple, sizes)):
        found = cut_lineage(_links_in_cells(distinct.where(F.size("vector") == length), number, least))
        counts.append(found.where("joined IS NULL").groupBy("id").agg(F.sum("copies").alias("linked")))
        links.append(found.where("joined IS NOT NULL AND joined <> id").select("id", "joined"))
    ids = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("_vector"))
    if not counts:
        alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        return ids.select("vec_id", *alone)
    linked, joined = counts[0], links[0]
    for more, other in zip(counts[1:], links[1:]):
        linked, joined = linked.unionByName(more), joined.unionByName(other)
    components = connected_components(joined)
    groups = (
        distinct.join(linked, "id", "left")
        .join(components, distinct["id"] == components["node"], "left")
        .where("copies > 1 OR linked > 0")
        .select(
            "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).cast("long").alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return (
        ids.withColumn("vector", F.transform("_vector", lambda x: x.cast("double")))
        .join(groups, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def _links_in_cells(distinct: DataFrame, number: int, least: float) -> DataFrame:
    """Rows (id, copies, null) with numbers of linked vectors, and (id, null, joined) that join components."""
    fitted = distinct.orderBy(F.xxhash64("id")).limit(FITTED_VECTORS).select("vector").toArrow()
    sample = _unit(fitted["vector"].combine_chunks())
    centres = fit_centres(sample, min(max(number // CELL_VECTORS, 1), max(len(sample) // 16, 1)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, visits = visited_cells(_unit(batch.column(0)), centres, least)
            bits = pa.array([row.tobytes() for row in np.packbits(visits, axis=1)], pa.binary())
            visits[np.arange(len(own)), own] = True
            rows, cells = np.nonzero(visits)
            columns = [*batch.columns, pa.array(own.astype(np.int32)), bits]
            yield pa.RecordBatch.from_arrays(
                [*[column.take(pa.array(rows)) for column in columns], pa.array(cells.astype(np.int32))],
                ["vector", "id", "copies", "own", "visits", "cell"],
            )

    visits = cut_lineage(
        distinct.select("vector", "id", "copies").mapInArrow(
            visit, "vector array<double>, id long, copies long, own int, visits binary, cell int"
        )
    )
    # At most one row per centre. Visitors of a cell meet only those at home there, so the two have blocks of their own.
    home = F.col("own") == F.col("cell")
    blocks = (
        visits.groupBy("cell")
        .agg(
            F.ceil(F.count_if(home) / BLOCK_VECTORS).cast("int").alias("homes"),
            F.ceil(F.count_if(~home) / BLOCK_VECTORS).cast("int").alias("guests"),
        )
        .where("homes > 0")
    )
    number_in = F.when(home, F.col("homes")).otherwise(F.greatest("guests", F.lit(1)))
    block = (F.pmod(F.xxhash64("id"), number_in) + F.when(home, 0).otherwise(F.col("homes"))).cast("int")
    others = F.sequence(F.lit(0), F.col("homes") + F.when(home, F.col("guests")).otherwise(0) - 1)
    pairs = (
        visits.join(F.broadcast(blocks), "cell")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("cell", "low", "high", "block", "id", "copies", "own", "visits", "vector")
    )

    def compare(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        sides = []
        for number in sorted({low, high}):
            rows = table.filter(pa.array(block == number))
            if not rows.num_rows:
                return _found([], [])
            sides.append(
                {
                    "id": rows["id"].to_numpy(),
                    "copies": rows["copies"].to_numpy().astype(float),
                    "own": rows["own"].to_numpy(),
                    "visits": np.frombuffer(b"".join(rows["visits"].to_pylist()), np.uint8).reshape(rows.num_rows, -1),
                    "v": _unit(rows["vector"].combine_chunks()),
                }
            )
        return _found(*_compare(sides[0], sides[1] if low != high else None, table["cell"][0].as_py(), least))

    return pairs.groupBy("cell", "low", "high").applyInArrow(compare, "id long, copies long, joined long")


def _found(counts: list[np.ndarray], joined: list[np.ndarray]) -> pa.Table:
    none = np.zeros((2, 0))
    counted = np.concatenate([none, *counts], axis=1).astype(np.int64)
    counted = counted[:, counted[1] > 0]
    links = np.concatenate([none, *joined], axis=1).astype(np.int64)
    return pa.table(
        {
            "id": pa.array(np.concatenate([counted[0], links[0]])),
            "copies": pa.chunked_array([pa.array(counted[1]), pa.nulls(links.shape[1], pa.int64())]),
            "joined": pa.chunked_array([pa.nulls(counted.shape[1], pa.int64()), pa.array(links[1])]),
        }
    )


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    flat = vectors.flatten().to_numpy()
    table = flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
    largest = np.abs(table).max(axis=1, keepdims=True, initial=0)
    table = table / np.where(largest > 0, largest, 1)  # keeps squares of tiny and huge numbers in range
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-300)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
