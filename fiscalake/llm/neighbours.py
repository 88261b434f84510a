"""Approximate nearest neighbours by inner product, in one kd-tree that is spread over the cluster.

The tree's top levels divide the projected vectors into cells, and each task builds the lower levels of one.
A query first searches the cell that it falls into. The neighbours found there set the radius of its
chi-square test, and it then visits only the cells within that radius.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.corpus import lookup, deduplicate_by_key
from fiscalake.llm.projected_trees import (
    NEIGHBOURS_SCHEMA,
    Cell,
    ProjectedTree,
    Projection,
)
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.scratch import materialize

_QUERY_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class _ProjectedSpace:
    """The projection and the top levels for the vectors of one length."""

    projection: Projection
    root: Cell


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.97,
    shard_rows: int = 4_096,
    block_rows: int = 4_096,
    sample_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Each query's `k` vectors of largest inner product: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both tables have `vec_id` and `embedding`. Each true neighbour is found with a probability of at least
    `confidence`. Scores are exact in double precision, and ties go to the smaller id.

    The cells are fitted on a fixed pseudo-random sample of at most `sample_values` components, to hold about
    `shard_rows` vectors each; every vector is then indexed. A fuller cell is dealt by id into shards of that
    size, and its visitors into blocks of `block_rows`, so a task is bounded however many vectors are equal.

    A query never finds the vector of its own id, nor one of another length; it gets fewer than `k` rows
    only if there are no more. Vectors that are null, empty or zero, or hold a null or non-finite component,
    take no part, nor do rows without an id. Of rows that share an id, the greatest vector counts.
    """
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    project = partial(
        Projection, projections=projections, confidence=confidence, seed=seed
    )
    spaces = _fit_spaces(vectors, project, shard_rows, sample_values)
    placed = materialize(
        _assign_cells(vectors, spaces, Projection.points), "placed-vectors"
    )
    corners = (
        F.array(*(end(F.col("point")[axis]) for axis in range(projections)))
        for end in (F.min, F.max)
    )
    shards = F.ceil(F.count("*") / shard_rows).alias("shards")
    cells = lookup(
        placed.groupBy("cell").agg(shards, F.array(*corners).alias("box")),
        "cells",
        16 * projections,
    )
    boxes = {row.cell: np.array(row.box) for row in cells.collect()}
    for space in spaces.values():
        space.root.bound(boxes)
    shard = F.pmod(F.hash("vec_id"), "shards")
    indexed = placed.join(cells, "cell").select(
        "vec_id", "embedding", "cell", shard.alias("shard")
    )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    at_home = materialize(
        _assign_cells(queries, spaces, Projection.centres).drop("point"),
        "placed-queries",
    )
    first = at_home.join(cells, "cell").withColumns(
        {"shard": shard, "floor": F.lit(-np.inf)}
    )
    nearby = materialize(
        best(_search_cells(indexed, first, spaces, k, block_rows)), "nearby"
    )

    floors = nearby.where(F.col("place") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    further = (
        _explode_candidate_cells(
            at_home.withColumnRenamed("cell", "home")
            .join(floors, "vec_id", "left")
            .fillna(-np.inf),
            spaces,
        )
        .join(cells, "cell")
        .withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
        .where((F.col("cell") != F.col("home")) | (F.col("shard") != shard))
    )
    found = nearby.drop("place").union(
        _search_cells(indexed, further, spaces, k, block_rows)
    )
    return best(found).select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _fit_spaces(
    vectors: DataFrame, project: Callable, cell_rows: int, sample_values: int
) -> dict[int, _ProjectedSpace]:
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * value))"
    )
    lengths = sorted(
        vectors.groupBy(F.size("embedding")).agg(F.count("*"), F.max(norm)).collect()
    )
    drawn = sample_values // max(
        (length for length, *_ in lengths), default=sample_values
    )
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(drawn).toArrow()
    samples = {
        length: _to_embedding_matrix(rows)
        for length, rows in _group_by_dimension(sample.combine_chunks().to_batches())
    }
    spaces, numbers = {}, count()
    for length, rows, radius in lengths:
        projection = project(length, radius)
        points = projection.points(samples.get(length, np.zeros((0, length))))
        spaces[length] = _ProjectedSpace(
            projection, Cell.fit(points, cell_rows * len(points) / rows, numbers)
        )
    return spaces


def _assign_cells(
    rows: DataFrame, spaces: dict[int, _ProjectedSpace], project: Callable
) -> DataFrame:
    """Add the projected `point` and its `cell`. A row of a length that no vector has is left out."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, alike in _group_by_dimension(batches):
            if space := spaces.get(length):
                points = project(space.projection, _to_embedding_matrix(alike))
                listed = pa.ListArray.from_arrays(
                    np.arange(0, points.size + 1, points.shape[1]), points.ravel()
                )
                yield alike.append_column("point", listed).append_column(
                    "cell", space.root.locate(points)
                )

    return rows.mapInArrow(
        locate,
        rows.selectExpr("*", "array(double(NULL)) AS point", "0L AS cell").schema,
    )


def _explode_candidate_cells(
    queries: DataFrame, spaces: dict[int, _ProjectedSpace]
) -> DataFrame:
    """Each query once for every `cell` that may hold a vector which scores its `floor` or more."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, alike in _group_by_dimension(batches):
            projection = spaces[length].projection
            matrix = _to_embedding_matrix(alike)
            reach = projection.reach(matrix, alike["floor"].to_numpy())
            for cell, rows in spaces[length].root.in_reach(
                projection.centres(matrix), reach, np.arange(len(alike))
            ):
                yield alike.take(rows).append_column("cell", np.full(len(rows), cell))

    return queries.mapInArrow(descend, queries.selectExpr("*", "0L AS cell").schema)


def _search_cells(
    indexed: DataFrame,
    visits: DataFrame,
    spaces: dict[int, _ProjectedSpace],
    k: int,
    block_rows: int,
) -> DataFrame:
    """The best `k` of each visit of a query to a `cell` and `shard`. A shard without visitors stays where it is."""
    blocks = lookup(
        visits.groupBy("cell", "shard").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        ),
        "blocks",
    )

    def grouped(rows: DataFrame, block: str, *columns: str):
        # Both sides descend from the same tables, so their columns are renewed to tell them apart.
        renewed = (
            f"{name} AS {name}"
            for name in ("cell", "shard", "vec_id", "embedding", *columns)
        )
        dealt = rows.join(blocks, ["cell", "shard"]).selectExpr(
            *renewed, f"{block} AS block"
        )
        return dealt.groupBy("cell", "shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not block.num_rows:
            return NEIGHBOURS_SCHEMA.empty_table()
        # In the order of the ids, a repeated task builds the same tree.
        ((length, members),) = _group_by_dimension(
            shard.sort_by("vec_id").combine_chunks().to_batches()
        )
        tree = ProjectedTree(
            members["vec_id"].to_numpy(),
            _to_embedding_matrix(members),
            spaces[length].projection,
        )
        return pa.concat_tables(
            tree.search(
                part["vec_id"].to_numpy(),
                _to_embedding_matrix(part),
                k,
                part["floor"].to_numpy(),
            )
            for part in block.to_batches(_QUERY_BATCH_SIZE)
        )

    shards = grouped(indexed, "explode(sequence(0, blocks - 1))")
    paired = shards.cogroup(grouped(visits, "pmod(xxhash64(vec_id), blocks)", "floor"))
    return paired.applyInArrow(search, from_arrow_schema(NEIGHBOURS_SCHEMA))


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        yield from (
            (length, batch.filter(lengths == length))
            for length in np.unique(lengths).tolist()
        )


def _to_embedding_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return (
        rows["embedding"].flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    usable = rows.where(finite & F.exists("embedding", lambda value: value != 0))
    return deduplicate_by_key(
        usable.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
