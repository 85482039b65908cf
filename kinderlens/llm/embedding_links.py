"""Near-duplicate embeddings: an epsilon grid order join.

Unit vectors are put in the order of grid cells on their leading principal
axes, with cells as wide as the largest distance at which two vectors link. The
sequence is cut into intervals. Pairs of intervals are refined recursively from
the whole sequence down, and pairs whose bounding boxes lie further apart than
that distance are skipped: they cannot hold a link. What remains is compared by
matrix products, in ever smaller halves with the same test.

Equal vectors count as one point with a multiplicity. A comparison returns, for
each vector, its number of links and enough of them to keep the groups
connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.llm.components import connected_components
from kinderlens.llm.near_duplicates import spanning_links
from kinderlens.llm.storage import stored

AXES = 8
INTERVAL = 4096
FANOUT = 16
_LEAF = 1024


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length one, in double precision; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width or int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        unit = _matrix(batch.column("embedding"), width)
        total += unit.T @ unit
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "value"])


def principal_axes(points: DataFrame, width: int) -> np.ndarray:
    """Leading eigenvectors of the vectors' second moments, summed over all vectors (width^2 numbers)."""
    rows = points.select("embedding").mapInArrow(partial(_moments, width=width), "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).collect()
    moments = np.zeros(width * width)
    for row in rows:
        moments[row["at"]] = row["value"]
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1][:, :AXES]


def _place(batches: Iterator[pa.RecordBatch], axes: np.ndarray, cell: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = _matrix(batch.column("embedding"), len(axes)) @ axes
        bounds = np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]
        cells = np.floor(at / cell).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            *(batch.column(n) for n in ("rep", "copies", "embedding")),
            pa.ListArray.from_arrays(bounds, at.ravel()), pa.ListArray.from_arrays(bounds, cells.ravel()),
        ], names=["rep", "copies", "embedding", "coordinates", "cells"])


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Squared distance between the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap)


def _compare(batches: Iterator[pa.RecordBatch], cosine: float, width: int) -> Iterator[pa.RecordBatch]:
    reach = 2 - 2 * cosine + 1e-9
    for batch in batches:
        for row in range(batch.num_rows):
            same = batch.column("a")[row] == batch.column("b")[row]
            sides = []
            for name in ("left", "right"):
                points = batch.column(name).slice(row, 1).flatten()
                at = points.field("coordinates")
                sides.append((points.field("rep").to_numpy(), points.field("copies").to_numpy(), _matrix(points.field("embedding"), width),
                              at.flatten().to_numpy().reshape(len(at), -1)))
            (ids_a, copies_a, unit_a, at_a), (ids_b, copies_b, unit_b, at_b) = sides
            counts_a, counts_b, links = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64), []
            small_a, small_b = unit_a.astype(np.float32), unit_b.astype(np.float32)

            def join(a: slice, b: slice) -> None:
                if same and b.start < a.start or _apart(at_a[a], at_b[b]) > reach:
                    return
                if max(a.stop - a.start, b.stop - b.start) > _LEAF:
                    halves = [[slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)] if s.stop - s.start > _LEAF else [s] for s in (a, b)]
                    for x in halves[0]:
                        for y in halves[1]:
                            join(x, y)
                    return
                product = small_a[a] @ small_b[b].T
                linked = product >= cosine + 1e-5  # single precision is sure of these
                i, j = np.nonzero((product >= cosine - 1e-5) & ~linked)
                linked[i, j] = np.einsum("ij,ij->i", unit_a[a][i], unit_b[b][j]) >= cosine
                own = same and a.start == b.start
                if own:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    return
                counts_a[a] += linked @ copies_b[b]
                if not own:
                    counts_b[b] += copies_a[a] @ linked
                n, m = linked.shape
                both = linked if own else np.block([[np.zeros((n, n), bool), linked], [linked.T, np.zeros((m, m), bool)]])
                names = ids_a[a] if own else np.concatenate([ids_a[a], ids_b[b]])
                some = np.flatnonzero(both.any(axis=0))
                first = spanning_links(both[np.ix_(some, some)])
                links.append(np.stack([names[some], names[some[first]]]))

            join(slice(0, len(ids_a)), slice(0, len(ids_b)))
            if links:
                src, dst = np.concatenate(links, axis=1)
                src, dst = src[src != dst], dst[src != dst]
                ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([counts_a, counts_b])
                ids, counts = ids[counts > 0], counts[counts > 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([src, ids])), pa.concat_arrays([pa.array(dst), pa.nulls(len(ids), pa.int64())]),
                    pa.array(np.concatenate([np.zeros(len(src), np.int64), counts]))], names=["src", "dst", "n_links"])


def close_intervals(intervals: DataFrame, count: int, reach: float) -> DataFrame:
    """(``a``, ``b``) of intervals whose boxes are within ``reach`` (squared): starts with the whole
    sequence against itself and refines every surviving pair into the pairs of its parts."""
    pairs = intervals.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(range(max(1, math.ceil(math.log(max(count, 2), FANOUT) - 1e-9)))):
        nodes = intervals.groupBy(F.expr(f"interval div {FANOUT**level}").alias("node")).agg(
            *[F.min(f"low_{k}").alias(f"low_{k}") for k in range(AXES)], *[F.max(f"high_{k}").alias(f"high_{k}") for k in range(AXES)])
        parts = nodes.select(F.expr(f"node div {FANOUT}").alias("parent"), F.struct("*").alias("box"))
        left = parts.select(F.col("parent").alias("a"), F.col("box").alias("x"))
        right = parts.select(F.col("parent").alias("b"), F.col("box").alias("y"))
        apart = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"x.low_{k}") - F.col(f"y.high_{k}"), F.col(f"y.low_{k}") - F.col(f"x.high_{k}")), 2) for k in range(AXES))
        pairs = pairs.join(left, "a").join(right, "b").where((F.col("x.node") <= F.col("y.node")) & (apart <= reach)).select(
            F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return pairs


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of (``vec_id``, ``embedding``).

    Vectors are linked at a cosine of ``cosine`` or more. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks that
    vector. Null, empty and zero vectors and those with null or non-finite components link with nothing;
    a shorter vector counts as one that ends in zeros. Rows with a null id are linked but give no group
    its name.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))")
    keys = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(f"key_{k}") for k in (1, 2)]
    keyed = vectors.select("vec_id", "embedding", *keys)
    points = stored(keyed.where("key_1 is not null and vec_id is not null").groupBy("key_1", "key_2").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "points")
    total, width = points.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if total:
        links = _links(points, total, width, cosine)
    else:
        links = vectors.sparkSession.createDataFrame([], "src long, dst long, n_links long")
    groups = connected_components(links.where("dst is not null").select("src", "dst"))
    counts = links.groupBy(F.col("src").alias("of")).agg(F.sum("n_links").alias("n"))
    named = points.select("key_1", "key_2", "rep", "copies").join(counts, F.col("rep") == F.col("of"), "left").join(
        groups, F.col("rep") == F.col("vertex"), "left").select(
        "key_1", "key_2", (F.coalesce("n", F.lit(0)) + F.col("copies")).alias("near"), F.coalesce("component", "rep").alias("group"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("group", "vec_id"))
    others = F.col("near") - F.col("vec_id").isNotNull().cast("int")
    return keyed.select("vec_id", "key_1", "key_2").join(named, ["key_1", "key_2"], "left").select(
        "vec_id", F.coalesce(others, F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(points: DataFrame, total: int, width: int, cosine: float) -> DataFrame:
    reach = 2 - 2 * cosine
    axes = principal_axes(points, width)
    axes = np.pad(axes, ((0, 0), (0, AXES - axes.shape[1])))
    placed = points.select("rep", "copies", "embedding").mapInArrow(
        partial(_place, axes=axes, cell=math.sqrt(reach)), "rep long, copies long, embedding array<double>, coordinates array<double>, cells array<int>")
    # the id holds the partition and the place in it; adding up the partitions' sizes gives the place in the whole order
    ordered = stored(stored(placed, "placed").repartitionByRange("cells", "rep").sortWithinPartitions("cells", "rep")
                     .withColumn("place", F.monotonically_increasing_id()).drop("cells"), "grid-order")
    sizes = ordered.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = ordered.join(offsets, F.shiftright("place", 33) == F.col("part")).withColumn(
        "interval", F.expr(f"(before + place - shiftleft(part, 33)) div {INTERVAL}"))
    intervals = stored(ranked.groupBy("interval").agg(
        F.collect_list(F.struct("rep", "copies", "embedding", "coordinates")).alias("points"),
        *[F.min(F.col("coordinates")[k]).alias(f"low_{k}") for k in range(AXES)],
        *[F.max(F.col("coordinates")[k]).alias(f"high_{k}") for k in range(AXES)]), "intervals")
    pairs = close_intervals(intervals.drop("points"), math.ceil(total / INTERVAL), reach + 1e-9)
    held = intervals.select("interval", "points")
    compared = pairs.join(held.select(F.col("interval").alias("a"), F.col("points").alias("left")), "a").join(
        held.select(F.col("interval").alias("b"), F.col("points").alias("right")), "b")
    return stored(compared.mapInArrow(partial(_compare, cosine=cosine, width=width), "src long, dst long, n_links long"), "vector-links")
