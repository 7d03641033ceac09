"""Influence in a directed multigraph (PageRank), to a proven accuracy.

influence(v) = (1 - damping) / N + damping * (S + D / N), where S sums what v's
referrers pass on (each splits its influence evenly over its edges) and D is the
influence of vertices without outgoing edges, which goes to everyone alike.

One step applies the equation to every vertex.  If no value moves by more than
``accuracy`` times the constant part (1 - damping) / N, every value is within
that share of the exact solution: what is left to come can be written as that
movement carried along all paths, and the exact solution is the constant part
carried along the same paths.

Steps are many and edges far more than vertices, so the edges are packed once.
Vertices are dealt into blocks; the edges from one block to another are one row,
which names their ends by their places in the blocks.  A step sends each block
what the edges from another block carry to it, already summed for each vertex.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage

#: Vertices of a block, on average.
BLOCK = 1 << 18
#: Edges that a task packs at a time.
PACKED = 1 << 21

_EDGES = "block int, other int, heads binary, tails binary"
_CELLS = f"{_EDGES}, starts binary"
_SENT = "block int, other int, places binary, amounts binary"
_STATE = "block int, degree binary, received binary, total double, least double, most double"


def _row(**values: int | float | np.ndarray) -> pa.RecordBatch:
    kinds = {int: pa.int32(), float: pa.float64(), np.ndarray: pa.binary()}
    return pa.RecordBatch.from_pydict({
        name: pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], kinds[type(v)]) for name, v in values.items()})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _beside(blocks: DataFrame, rows: DataFrame, tasks: int) -> DataFrame:
    """The row of each block, followed in the same task by the ``rows`` for it."""
    return (blocks.unionByName(rows, allowMissingColumns=True).repartition(tasks, "block")
            .sortWithinPartitions("block", F.col("other").asc_nulls_first()))


def _pack_vertices(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    return pa.Table.from_batches([_row(
        block=table["block"][0].as_py(), ids=table["id"].to_numpy(), degree=table["degree"].to_numpy(),
        received=np.zeros(table.num_rows))])


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges as they come, those between the same two blocks in one row."""
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, other, src, dst = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        order = np.lexsort((other, block))
        block, other, src, dst = block[order], other[order], src[order], dst[order]
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(other) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(src)], strict=True):
            yield _row(block=int(block[a]), other=int(other[a]), heads=src[a:b], tails=dst[a:b])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED:
            yield from packed(held)
            held, size = [], 0
    if size:
        yield from packed(held)


def _place_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names the sources by their places; the edges go on to the block of their targets."""
    for row in _rows(batches):
        if row["other"] is None:
            ids = np.frombuffer(row["ids"], np.int64)
        else:
            places = np.searchsorted(ids, np.frombuffer(row["heads"], np.int64)).astype(np.int32)
            yield _row(block=row["other"], other=row["block"], heads=places, tails=np.frombuffer(row["tails"], np.int64))


def _place_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names the targets by their places and puts the edges into one row for each two
    blocks, or a few if they are very many, in the order of their targets."""
    def cell(block: int, other: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        heads, tails = (np.concatenate(part) for part in zip(*held, strict=True))
        order = np.argsort(tails, kind="stable")
        tails, starts = np.unique(tails[order], return_index=True)
        return _row(block=other, other=block, heads=heads[order], tails=tails, starts=starts.astype(np.int32))

    at, held, size = None, [], 0
    for row in _rows(batches):
        if held and (at != (row["block"], row["other"]) or size >= 2 * PACKED):
            yield cell(*at, held)
            held, size = [], 0
        if row["other"] is None:
            ids = np.frombuffer(row["ids"], np.int64)
        else:
            at = row["block"], row["other"]
            places = np.searchsorted(ids, np.frombuffer(row["tails"], np.int64)).astype(np.int32)
            held.append((np.frombuffer(row["heads"], np.int32), places))
            size += len(places)
    if held:
        yield cell(*at, held)


def _pass_on(batches: Iterator[pa.RecordBatch], constant: float, damping: float) -> Iterator[pa.RecordBatch]:
    """What the edges carry from one block to another, summed for each target."""
    for row in _rows(batches):
        if row["other"] is None:
            share = constant + damping * np.frombuffer(row["received"])
            share /= np.maximum(np.frombuffer(row["degree"], np.int64), 1)
        else:
            carried = share[np.frombuffer(row["heads"], np.int32)]
            yield _row(block=row["other"], other=row["block"], places=np.frombuffer(row["tails"], np.int32),
                       amounts=np.add.reduceat(carried, np.frombuffer(row["starts"], np.int32)))


def _receive(batches: Iterator[pa.RecordBatch], constant: float, damping: float) -> Iterator[pa.RecordBatch]:
    """Each block with what its vertices received, and how far that moves them."""
    def moved(state: dict, received: np.ndarray) -> pa.RecordBatch:
        change = damping * received - (constant + damping * np.frombuffer(state["received"]))
        return _row(block=state["block"], degree=np.frombuffer(state["degree"], np.int64), received=received,
                    total=float(received.sum()), least=float(change.min()), most=float(change.max()))

    state = None
    for row in _rows(batches):
        if row["other"] is None:
            if state:
                yield moved(state, received)
            state, received = row, np.zeros(len(row["received"]) // 8)
        else:
            received[np.frombuffer(row["places"], np.int32)] += np.frombuffer(row["amounts"])
    if state:
        yield moved(state, received)


def _unpack(batches: Iterator[pa.RecordBatch], constant: float, damping: float) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield pa.RecordBatch.from_pydict({"id": np.frombuffer(row["ids"], np.int64),
                                          "influence": constant + damping * np.frombuffer(row["received"])})


def pack_edges(edges: DataFrame, vertices: DataFrame, blocks: int) -> DataFrame:
    """One row for the edges (block, other, src, dst) from one block of ``vertices``
    to another; very many edges make a few rows."""
    known = vertices.select("block", "ids")
    placed = _beside(known, edges.mapInArrow(_pack_edges, _EDGES), blocks).mapInArrow(_place_heads, _EDGES)
    return _beside(known, placed, blocks).mapInArrow(_place_tails, _CELLS)


def influence(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, accuracy: float = 5e-4,
              max_steps: int = 500, block_size: int = BLOCK) -> DataFrame:
    """``(id, influence)`` for every id of ``vertices``, which hold both ends of
    all ``edges`` (src, dst).  Repeated edges count each time.

    A task holds one block of about ``block_size`` vertices and the edges between
    two blocks.  The result of a step is a reliable checkpoint; three numbers per
    step return to the driver."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    ids = cut_lineage(vertices.select("id").distinct().join(out, "id", "left")
                      .select("id", F.coalesce("degree", F.lit(0)).alias("degree")))
    n, n_edges = ids.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if n == 0:
        return ids.select("id", F.lit(0.0).alias("influence"))
    blocks = max(ceil(n / block_size), ceil(sqrt(n_edges / (2 * PACKED))))

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    known = cut_lineage(ids.where("id IS NOT NULL").select(block("id").alias("block"), "id", "degree")
                        .groupBy("block").applyInArrow(_pack_vertices, "block int, ids binary, degree binary, received binary"))
    cells = cut_lineage(pack_edges(edges.where("src IS NOT NULL AND dst IS NOT NULL").select(
        block("src").alias("block"), block("dst").alias("other"), "src", "dst"), known, blocks))
    base, constant = (1 - damping) / n, 1.0 / n
    state = known.select("block", "degree", "received")
    for _ in range(max_steps):
        now = {"constant": constant, "damping": damping}
        sent = _beside(state, cells, blocks).mapInArrow(partial(_pass_on, **now), _SENT)
        step = cut_lineage(_beside(state, sent, blocks).mapInArrow(partial(_receive, **now), _STATE))
        still = F.lit(-constant)  # if no id is known, none receives anything
        received, least, most = step.agg(F.coalesce(F.sum("total"), F.lit(0.0)), F.coalesce(F.min("least"), still),
                                         F.coalesce(F.max("most"), still)).first()
        # All influence adds up to 1, so what no edge passed on is what the dead ends hold.
        constant = base + damping * (1.0 - received) / n
        state = step.select("block", "degree", "received")
        moved = max(most + constant, -(least + constant))
        if moved <= accuracy * base:
            ranked = known.select("block", "ids").join(state, "block").select("ids", "received").mapInArrow(
                partial(_unpack, constant=constant, damping=damping), "id long, influence double")
            # No edge leads to or from an unknown id.
            return ranked.union(ids.where("id IS NULL").select("id", F.lit(constant)))
    raise RuntimeError(f"influence still moves by {moved} after {max_steps} steps")
