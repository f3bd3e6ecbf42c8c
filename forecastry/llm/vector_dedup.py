"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors lie within ``epsilon`` of each other exactly if their cosine
reaches the threshold. They are turned onto their principal axes, sorted by
the grid cells of width epsilon that they fall in, leading axes first, and cut
into blocks that follow one another in that order. Intervals of blocks are then
joined recursively. A pair of intervals whose boxes lie farther apart than
epsilon is skipped with everything in it; the rest is split further, down to
pairs of blocks, whose vectors are compared.

Each block is one file in the session's shared storage. A task gets the names
of the blocks that it compares and reads them there, so vectors are shuffled and
stored once, however many blocks they are compared with.

Equal vectors count as one beforehand. A task returns no list of pairs but, per
vector, how many it links to and one link towards a vector it is connected with,
so dense groups don't grow with their square.
"""

from __future__ import annotations

import hashlib
import io
import math
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecastry.llm.common import arrow_schema, map_batches
from forecastry.operators.components import connected_components
from forecastry.storage import run_folder

BLOCK = 4096
#: Intervals are split into this many at each step of the recursion.
FANOUT = 8
#: Vectors that the principal axes are worked out from. The axes only steer what can be skipped.
AXES_SAMPLE = 20_000
#: Axes that take part in the sort order and the boxes.
SORT_AXES, BOX_AXES = 6, 32
#: The order is cut into about this many spans of blocks; one task compares two spans.
SPANS = 24
#: Links that a task holds before it works them into its groups.
LINKS_HELD = 4_000_000


def scaled_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors that have a direction, their largest component scaled to 1, per length: row numbers and a matrix."""
    values = np.asarray(column.values.to_numpy(zero_copy_only=False), np.float64)
    starts = column.offsets.to_numpy()
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(starts), 0)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        largest = np.abs(matrix).max(1)
        good = (largest > 0) & np.isfinite(largest)
        yield rows[good], matrix[good] / largest[good, None] + 0.0


def digests(matrix: np.ndarray) -> list[bytes]:
    """What stands for each row of a matrix."""
    return [hashlib.sha256(row).digest()[:16] for row in matrix]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Unit vectors of the rows, in double precision; the largest component is scaled first, which keeps squares in range."""
    matrix = matrix / np.abs(matrix).max(1, initial=0, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def padded(rows: list[np.ndarray], width: int, dtype: type = np.float64) -> np.ndarray:
    """Vectors as the rows of a matrix, with zeros behind those that are shorter."""
    matrix = np.zeros((len(rows), width), dtype)
    for line, row in zip(matrix, rows):
        line[:len(row)] = row
    return matrix


def vector_keys(vectors: DataFrame) -> DataFrame:
    """vec_id, size and digest of every vector. Vectors of one direction share a digest; it is null without a direction."""
    def run(batch: pa.RecordBatch) -> list:
        keys: list = [None] * batch.num_rows
        sizes = np.zeros(batch.num_rows, np.int32)
        for rows, matrix in scaled_vectors(batch.column("embedding")):
            sizes[rows] = matrix.shape[1]
            for row, key in zip(rows, digests(matrix)):
                keys[row] = key
        return [batch.column("vec_id"), sizes, keys]

    return map_batches(vectors, run, "vec_id long, size int, digest binary")


def principal_axes(vectors: DataFrame, width: int, n: int) -> np.ndarray:
    """The axes of a bounded sample, those with most spread first; shorter vectors count as padded."""
    def run(batch: pa.RecordBatch) -> list:
        return [[row.tobytes() for _, matrix in scaled_vectors(batch.column("embedding")) for row in unit(matrix)]]

    share = min(1.0, AXES_SAMPLE / n)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= share * (1 << 30)).limit(2 * AXES_SAMPLE)
    matrix = padded([np.frombuffer(r.unit) for r in map_batches(sample, run, "unit binary").collect()], width)
    _, axes = np.linalg.eigh(np.cov(matrix, rowvar=False).reshape(width, width)) if len(matrix) > 1 else (0, np.eye(width))
    return axes[:, ::-1]


def grid_blocks(vectors: DataFrame, folder: str, axes: np.ndarray, epsilon: float, n: int) -> DataFrame:
    """Write the distinct vectors in grid order as blocks below ``folder``: cells, first, low and high corner, and name.

    A block has the least ids, how many vectors are equal, the sizes and the vectors, in the precision of the input.
    """
    width, most = len(axes), BLOCK
    dtype = np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64

    def cells(batch: pa.RecordBatch) -> list | None:
        """Equal vectors of a batch as one row, so that many copies don't meet in one task."""
        ids, column = batch.column("vec_id").to_numpy(), batch.column("embedding")
        found: dict[bytes, list] = {}
        for rows, matrix in scaled_vectors(column):
            places = np.floor(unit(matrix) @ axes[:matrix.shape[1], :SORT_AXES] / epsilon).astype(np.int32)
            for row, key, place in zip(rows.tolist(), digests(matrix), places):
                held = found.setdefault(key, [place, key, ids[row], 0, row])
                held[2], held[3] = min(held[2], ids[row]), held[3] + 1
        if not found:
            return None
        values, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        places, keys, firsts, copies, rows = zip(*found.values())
        return [[p.tolist() for p in places], list(keys), np.array(firsts), np.array(copies),
                [values[starts[row]:starts[row + 1]].astype(dtype).tobytes() for row in rows]]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Rows of distinct vectors; equal ones follow one another."""
        last: list | None = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None and last[1] == row[1]:
                    last[2], last[3] = min(last[2], row[2]), last[3] + row[3]
                    continue
                if last is not None:
                    yield last
                last = list(row)
        if last is not None:
            yield last

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        rows = merged(batches)
        while held := list(islice(rows, most)):
            places, _, ids, copies, raw = zip(*held)
            lines = [np.frombuffer(r, dtype) for r in raw]
            matrix = padded(lines, width, dtype)
            turned = unit(matrix.astype(np.float64)) @ axes[:, :BOX_AXES]
            block, name = io.BytesIO(), f"{uuid.uuid4().hex}.npz"
            np.savez(block, ids=np.array(ids), copies=np.array(copies), sizes=np.array([len(x) for x in lines]), matrix=matrix)
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(block.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                [places[0], ids[0], turned.min(0).tolist(), turned.max(0).tolist(), name], schema.types)], schema=schema)

    schema = arrow_schema("cells array<int>, first long, low array<double>, high array<double>, name string")
    placed = map_batches(vectors, cells, "cells array<int>, digest binary, vec_id long, n long, vector binary")
    ordered = placed.repartitionByRange(math.ceil(n / most / 4), "cells", "digest").sortWithinPartitions("cells", "digest")
    return ordered.mapInArrow(pack, "cells array<int>, first long, low array<double>, high array<double>, name string").checkpoint()


def close_intervals(boxes: DataFrame, n: int, epsilon: float) -> DataFrame:
    """The pairs of blocks (a <= b) that the recursion reaches.

    ``boxes`` has the place of each block in the order, and its corners.
    """
    depth = 0
    while FANOUT ** depth < n:
        depth += 1
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(depth - 1, -1, -1):
        node = F.floor(F.col("place") / FANOUT ** level).cast("long")
        corners = boxes.groupBy(node.alias("node")).agg(
            F.array(*[F.min(F.get("low", F.lit(i))) for i in range(BOX_AXES)]).alias("low"),
            F.array(*[F.max(F.get("high", F.lit(i))) for i in range(BOX_AXES)]).alias("high"))
        child = corners.withColumn("up", F.floor(F.col("node") / FANOUT).cast("long"))
        left = child.select(F.col("up").alias("a"), F.col("node").alias("x"), F.col("low").alias("xl"), F.col("high").alias("xh"))
        right = child.select(F.col("up").alias("b"), F.col("node").alias("y"), F.col("low").alias("yl"), F.col("high").alias("yh"))
        gaps = F.zip_with(F.zip_with("xl", "yh", lambda p, q: p - q), F.zip_with("yl", "xh", lambda p, q: p - q),
                          lambda p, q: F.greatest(p, q, F.lit(0.0)))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + F.coalesce(gap * gap, F.lit(0.0)))
        pairs = pairs.join(left, "a").join(right, "b").where((F.col("x") <= F.col("y")) & (apart <= epsilon ** 2 + 1e-9)) \
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
    return pairs


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a`` and ``b``, pair by pair. ``label`` has the least place of each place's group."""
    a, b = label[a], label[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while ((further := label[label]) != label).any():
            label[:] = further
        a, b = label[a], label[b]


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two matrices of unit vectors whose cosine reaches the threshold, some hundred rows of the first at a time.

    Single precision settles all but those next to the threshold, which are worked out in double precision.
    """
    rough, other = x.astype(np.float32), y.astype(np.float32).T
    at_once = max(1, (1 << 21) // x.shape[1])
    for start in range(0, len(x), 512):
        cosines = rough[start:start + 512] @ other
        i, j = np.nonzero(cosines >= threshold - 1e-4)
        close = cosines[i, j] >= threshold + 1e-4
        i += start
        unsure = np.flatnonzero(~close)
        for part in (unsure[k:k + at_once] for k in range(0, len(unsure), at_once)):
            close[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
        yield i[close], j[close]


def compare_blocks(pairs: DataFrame, folder: str, threshold: float) -> DataFrame:
    """Per vector with a link, how many vectors it links to, and one link: vec_id, links, towards.

    ``pairs`` has, per task, the names of the blocks to compare as an array of ``a`` and ``b``. A vector comes once per task.
    """
    def compare(names: list[dict]) -> pa.RecordBatch:
        store, root = fs.FileSystem.from_uri(folder)

        def load(name: str) -> tuple:
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                block = np.load(io.BytesIO(stream.read()))
            if name not in starts:
                starts[name] = sum(map(len, ids))
                ids.append(block["ids"])
            return starts[name], block["copies"], block["sizes"], unit(block["matrix"].astype(np.float64))

        starts: dict[str, int] = {}
        ids: list[np.ndarray] = []
        label, links, held, last = np.arange(0), np.zeros(0, np.int64), [], None
        for a, b in sorted((pair["a"], pair["b"]) for pair in names):
            if last is None or last[0] != a:
                last = a, load(a)
            one = last[1]
            two = one if a == b else load(b)
            known = sum(map(len, ids))
            label = np.concatenate([label, np.arange(len(label), known)])
            links = np.concatenate([links, np.zeros(known - len(links), np.int64)])
            near = np.arange(len(one[1]) + len(two[1]))  # groups within this pair of blocks
            second = 0 if a == b else len(one[1])
            for i, j in close_pairs(one[3], two[3], threshold):
                fit = (one[2][i] == two[2][j]) & ((a != b) | (i < j))
                i, j = i[fit], j[fit]
                np.add.at(links, one[0] + i, two[1][j])
                np.add.at(links, two[0] + j, one[1][i])
                unite(near, i, second + j)
            linked = np.flatnonzero(near != np.arange(len(near)))
            place = np.concatenate([one[0] + np.arange(len(one[1])), two[0] + np.arange(len(two[1]))])
            held.append((place[linked], place[near[linked]]))
            if sum(len(x) for x, _ in held) > LINKS_HELD:
                unite(label, *map(np.concatenate, zip(*held)))
                held.clear()
        if held:
            unite(label, *map(np.concatenate, zip(*held)))
        found, every = np.flatnonzero(links), np.concatenate(ids)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (every[found], links[found], every[label[found]])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names in batch.column("pairs"):
                yield compare(names.as_py())

    schema = arrow_schema("vec_id long, links long, towards long")
    # One task per row. Without the number Spark would merge such small rows into a single task.
    return pairs.repartition(max(1, pairs.count())).mapInArrow(run, "vec_id long, links long, towards long")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``: vec_id, n_links, component_id, kept.

    ``vectors`` needs a unique vec_id, and embedding, an array of numbers;
    other columns are ignored. All pairs count, whatever order or block they
    fall in. Vectors that are null, empty or zero, or hold null, infinite or
    undefined numbers, link with nothing, and so do vectors of different
    lengths. Cosines are taken in double precision. An empty table gives an
    empty result.
    """
    folder = run_folder(vectors.sparkSession, "vectors")
    epsilon = math.sqrt(2 * (1 - threshold))
    if vectors.schema["embedding"].dataType.elementType != T.FloatType():
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    vectors = vectors.select("vec_id", "embedding")
    keys = vector_keys(vectors).checkpoint()
    lone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    n, width = keys.where("digest IS NOT NULL").agg(F.count("*"), F.max("size")).first()
    if not n:
        return keys.select("vec_id", *lone)
    blocks = grid_blocks(vectors, folder, principal_axes(vectors, width, n), epsilon, n)
    order = blocks.selectExpr("row_number() OVER (ORDER BY cells, first) - 1 AS place", "low", "high", "name").checkpoint()
    count = order.count()
    span = math.ceil(count / SPANS)
    names = [order.select(F.col("place").alias(c), F.col("name").alias(f"{c}_name")) for c in "ab"]
    dealt = close_intervals(order, count, epsilon).join(names[0], "a").join(names[1], "b").groupBy(
        F.floor(F.col("a") / span), F.floor(F.col("b") / span)).agg(
        F.collect_list(F.struct(F.col("a_name").alias("a"), F.col("b_name").alias("b"))).alias("pairs")).select("pairs").checkpoint()
    linked = compare_blocks(dealt, folder, threshold).checkpoint()
    links = linked.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    labels = connected_components(linked, "vec_id", "towards").withColumnRenamed("node", "first")
    classes = keys.where("digest IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")) \
        .join(links, "first", "left").join(labels, "first", "left").select(
        "digest", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("label", "first").alias("component_id"))
    return keys.join(classes, "digest").select("vec_id", "n_links", "component_id", (F.col("component_id") == F.col("vec_id")).alias("kept")) \
        .union(keys.where("digest IS NULL").select("vec_id", *lone))
