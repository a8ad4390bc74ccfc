"""Weights that pass along very many links, step by step.

Rows of single links would be shuffled in every step.  So items are numbered
and dealt into blocks, and all that leads from one block to another travels
as one row of arrays: six bytes for each item reached, however many links of
the block lead to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.ordering import number_rows
from relata.sources.store import materialize

BLOCK = 1 << 15  # items; places within a block must fit two bytes
HUB = 1 << 20  # links of one item that are kept in one row
PLACE, SHARE, WEIGHT, NUMBER = "<u2", "<f4", "<f8", "<i4"

_PACKED = "block int, shares binary, sources binary, targets binary, to_blocks binary, counts binary"
_PASSED = "block int, places binary, amounts binary, inflow binary"
_SETTLED = "block int, inflow binary, change double, doubt double, total double"


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "long": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _received(row: dict, size: int) -> np.ndarray:
    """What has reached each item of a block."""
    places = np.frombuffer(b"".join(row["places"] or ()), PLACE)
    return np.bincount(places, np.frombuffer(b"".join(row["amounts"] or ()), SHARE), size)


def _pass_on(batches: Iterator[pa.RecordBatch], scale: float, last: bool) -> Iterator[pa.RecordBatch]:
    """Each item's weight, 1 plus ``scale`` times what it received, divided among its links."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        shares = np.frombuffer(row["shares"], SHARE)
        inflow = _received(row, len(shares)) if row["inflow"] is None else np.frombuffer(row["inflow"], WEIGHT)
        inflow = scale * inflow
        passed = [(row["block"], None, None, inflow.astype(WEIGHT).tobytes())] if last else []
        sources, targets = (np.frombuffer(row[c], PLACE) for c in ("sources", "targets"))
        if len(sources):
            to_blocks, counts = (np.frombuffer(row[c], NUMBER) for c in ("to_blocks", "counts"))
            nth = np.repeat(np.arange(len(counts)), counts)
            starts = np.flatnonzero(np.diff(nth * (2 * BLOCK) + targets, prepend=-1))
            amounts = np.add.reduceat(((1 + inflow) * shares)[sources], starts).astype(SHARE)
            places, ends = targets[starts], np.searchsorted(nth[starts], np.arange(len(counts) + 1))
            for block, start, end in zip(to_blocks.tolist(), ends[:-1], ends[1:], strict=True):
                passed.append((block, places[start:end].tobytes(), amounts[start:end].tobytes(), None))
        yield _rows(_PASSED, passed)


def _settle(batches: Iterator[pa.RecordBatch], tolerance: float) -> Iterator[pa.RecordBatch]:
    """What each item received last, and how far that is from what it had received before."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        before = np.frombuffer(row["inflow"], WEIGHT)
        inflow = _received(row, len(before))
        change, weights = inflow - before, 1 + inflow
        doubt = (np.maximum(np.abs(change) - tolerance, 0) / weights).sum()
        yield _rows(_SETTLED, [(row["block"], inflow.astype(WEIGHT).tobytes(), change.sum(), doubt, weights.sum())])


class PackedLinks:
    """The links ``(a, b)``, each given once, with the part ``follow`` of an item's weight divided among its links."""

    def __init__(self, links: DataFrame, follow: float):
        spark = links.sparkSession
        ends = F.array(*[F.struct(F.col(c).alias("item"), F.lit(n).alias("degree")) for c, n in (("a", 1), ("b", 0))])
        degrees = links.select(F.inline(ends)).groupBy("item").agg(F.sum("degree").alias("degree"))
        self.items = number_rows(degrees, [F.col("item")], "number", start=-1)
        self.count = count = self.items.count()
        self.blocks = blocks = count // BLOCK + 1

        reached = links.join(self.items.select(F.col("item").alias("b"), F.col("number").alias("target")), "b").select("a", "target")
        linked = self.items.join(reached, F.col("item") == F.col("a"), "left").select(
            (F.col("number") % blocks).cast("int").alias("block"),
            F.expr(f"if(degree > {HUB}, target % (degree div {HUB} + 1), 0)").cast("int").alias("part"),
            F.expr(f"number div {blocks}").cast("int").alias("place"),
            F.expr(f"if(degree > 0, {follow!r}D / degree, 0)").cast("float").alias("share"),
            F.coalesce("target", F.lit(-1)).alias("target"),
        )

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            block = key[0].as_py()
            place, share, target = (table.column(c).to_numpy() for c in ("place", "share", "target"))
            shares = np.zeros(len(range(block, count, blocks)), SHARE)
            shares[place] = share
            place, target = place[target >= 0], target[target >= 0]
            order = np.lexsort((target // blocks, target % blocks))
            place, target = place[order], target[order]
            to_blocks, counts = np.unique(target % blocks, return_counts=True)
            columns = (shares, place.astype(PLACE), (target // blocks).astype(PLACE), to_blocks.astype(NUMBER), counts.astype(NUMBER))
            return pa.Table.from_batches([_rows(_PACKED, [(block, *[c.tobytes() for c in columns])])])

        self.packed = materialize(spark, linked.groupBy("block", "part").applyInArrow(pack, _PACKED), "packed-links")

    def after(self, settled: DataFrame | None, scale: float, steps: int, tolerance: float) -> DataFrame:
        """What has reached the items of each block after some ``steps``, as ``inflow``.

        The first step starts from ``scale`` times the inflow in ``settled``, an earlier
        result, or from none.  ``change``
        is what the last step added in sum, ``total`` the sum of all weights, and ``doubt``
        the sum of all changes beyond the ``tolerance``, each divided by the item's weight.
        """
        nothing = [F.lit(None).cast("array<binary>").alias(c) for c in ("places", "amounts")]
        if settled is None:
            rows = self.packed.select("*", *nothing, F.lit(None).cast("binary").alias("inflow"))
        else:
            rows = self.packed.join(settled.select("block", *nothing, "inflow"), "block")
        for step in range(steps):
            if step:
                rows = self.packed.join(self._gathered(passed), "block", "left")
            passed = rows.mapInArrow(partial(_pass_on, scale=1.0 if step else scale, last=step == steps - 1), _PASSED)
        settled = self._gathered(passed).mapInArrow(partial(_settle, tolerance=tolerance), _SETTLED)
        return materialize(self.packed.sparkSession, settled, "weights")

    def weights(self, settled: DataFrame) -> DataFrame:
        """``(item, weight)`` for every item."""
        blocks = self.blocks

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                weights = 1 + np.frombuffer(row["inflow"], WEIGHT)
                numbers = row["block"] + blocks * np.arange(len(weights))
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(weights)], ["number", "weight"])

        found = settled.select("block", "inflow").mapInArrow(unpack, "number long, weight double")
        return self.items.join(found, "number").select("item", "weight")

    @staticmethod
    def _gathered(passed: DataFrame) -> DataFrame:
        lists = [F.collect_list(c).alias(c) for c in ("places", "amounts")]
        return passed.groupBy("block").agg(*lists, F.first("inflow", ignorenulls=True).alias("inflow"))
