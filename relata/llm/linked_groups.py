"""Links between similar items.

Candidate search puts items under keys that similar items share.  What then
has to be compared are the items under one key.  Most keys hold few items;
a key of a large family of near copies may hold very many, so such keys are
cut into blocks and every pair of blocks is compared in a task of its own.
Within each task only the connections are returned, not all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.sources.store import materialize

BLOCK = 2000
_LINKS = "a long, b long, deferred boolean, value string"

# Given an array of values and two arrays of places in it: which pairs of values are alike.
Alike = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _connections(items: np.ndarray, values: np.ndarray, alike: Alike) -> tuple[np.ndarray, np.ndarray]:
    """Each item of one group with the smallest item that it reaches, where that is another."""
    left, right = np.triu_indices(len(items), 1)
    linked = alike(values, left, right)
    left, right = left[linked], right[linked]
    label = np.arange(len(items))
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(items))
    return items[moved], items[label[moved]]


def _in_groups(keys: np.ndarray, items: np.ndarray, values: np.ndarray, alike: Alike) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``keys``; pairs of all small groups are compared at once."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, int)
    sizes = np.diff(starts, append=len(keys))
    small = np.repeat(sizes <= 16, sizes)
    found = [(items[:0], items[:0])]
    for step in range(1, 16):
        at = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:]))
        if not len(at):
            break
        at = at[alike(values, at, at + step)]
        found.append((items[at], items[at + step]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
        group = slice(start, start + size)
        found.append(_connections(items[group], values[group], alike))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def links_within_keys(members: DataFrame, partitions: int, alike: Alike, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all items which are alike and share a key.

    ``members`` has the long columns ``key`` and ``item``, each pair once,
    and may have a string column ``value``, which is then compared in place
    of the items.
    """
    columns = members.columns

    def compare(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
        waiting, large = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table]).combine_chunks()
            keys = table["key"].to_numpy()
            if large is not None:  # the rest of a key that is too large for one task
                cut = int(np.searchsorted(keys, large, "right"))
                if cut:
                    yield _deferred(table.slice(0, cut))
                table, keys = table.slice(cut), keys[cut:]
            waiting = table
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            yield from _compared(table.slice(0, cut), most, alike)
            waiting, large = table.slice(cut), None
            if waiting.num_rows > most:
                large = keys[-1]
                yield _deferred(waiting)
                waiting = None
        if waiting is not None:
            yield from _compared(waiting, most, alike)

    def dealt(rows: DataFrame, most: float) -> DataFrame:
        rows = rows.select(columns).repartition(partitions, "key").sortWithinPartitions("key")
        return rows.mapInArrow(lambda batches: compare(batches, most), _LINKS)

    first = materialize(members.sparkSession, dealt(members, block), "links")
    large = first.where("deferred").select(F.col("a").alias("key"), F.col("b").alias("item"), "value")
    sizes = large.groupBy("key").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    pairs = (
        large.join(sizes, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("key", pair)
    )
    return first.where("not deferred").select("a", "b").union(dealt(pairs, float("inf")).select("a", "b"))


def _deferred(table: pa.Table) -> pa.RecordBatch:
    values = table["value"] if "value" in table.column_names else pa.nulls(table.num_rows, pa.string())
    columns = {"a": table["key"], "b": table["item"], "deferred": np.full(table.num_rows, True), "value": values}
    return pa.table(columns).combine_chunks().to_batches()[0]


def _compared(table: pa.Table, most: float, alike: Alike) -> Iterator[pa.RecordBatch]:
    """Compare the groups of up to ``most`` items and put the others off."""
    if not table.num_rows:
        return
    keys, items = table["key"].to_numpy(), table["item"].to_numpy()
    values = table["value"].to_numpy() if "value" in table.column_names else items
    _, place, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    large = sizes[place] > most
    a, b = _in_groups(keys[~large], items[~large], values[~large], alike)
    same = {"deferred": pa.array(np.full(len(a), False)), "value": pa.nulls(len(a), pa.string())}
    yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)} | same)
    if large.any():
        yield _deferred(table.filter(pa.array(large)))
