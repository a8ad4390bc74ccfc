"""Exact corpus-wide counts of hashed word sequences, delivered back to the documents.

A row per n-gram would make the shuffle many times larger than the text.
Instead the documents are dealt into buckets of a few megabytes; each bucket
sends its distinct n-grams as sorted arrays, one array per range of hash
values.  The task of a hash range adds up the counts and returns, for every
bucket, the totals in the order in which that bucket had sent its n-grams.
However common an n-gram is, it reaches its range at most once per bucket.

Sequences are told apart by 64-bit hashes: among n different ones, a given
sequence is taken for another with probability n / 2**64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 4 << 20
_COUNTS = "bucket int, part int, kind int, hashes binary, counts binary"
_TOTALS = "bucket int, part int, kind int, totals binary"

Grams = Callable[..., dict[int, np.ndarray]]


def in_buckets(
    docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int = BUCKET_BYTES
) -> tuple[DataFrame, int]:
    """``(id, text, bucket)`` dealt into buckets of about ``bucket_bytes`` of text, and their number."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(shuffle, -(-size // bucket_bytes))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The text takes part in the choice, so that rows without an id spread too.
    bucket = F.pmod(F.xxhash64("id", "text"), F.lit(buckets)).cast("int")
    return rows.withColumn("bucket", bucket).repartition(buckets, "bucket"), buckets


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest bytes first: small numbers leave runs of zeros that compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def bucket_totals(rows: DataFrame, buckets: int, grams: Grams, known: DataFrame | None = None) -> DataFrame:
    """For every bucket, the corpus-wide counts of its distinct n-grams.

    ``grams`` turns a bucket's texts into arrays of hashes by kind of n-gram;
    kinds are counted apart.  With ``known``, an earlier result, it also gets
    the bucket's totals from there, to leave out what these rule out.  Read
    the result with :func:`totals_of`.
    """

    def send(table: pa.Table, *totals: pa.Table) -> pa.Table:
        out: list[tuple] = []
        bucket = table["bucket"][0].as_py()
        for kind, hashes in grams(table["text"], *totals).items():
            found, counts = np.unique(hashes, return_counts=True)
            part = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(found)], strict=True):
                steps = np.diff(found[low:high], prepend=np.uint64(0))
                out.append((bucket, int(part[low]), kind, _planes(steps), _planes(counts[low:high].astype(np.uint32))))
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        names = ["bucket", "part", "kind", "hashes", "counts"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def add_up(table: pa.Table) -> pa.Table:
        totals: list[bytes | None] = [None] * table.num_rows
        kinds = table["kind"].to_numpy()
        for kind in np.unique(kinds):
            at = np.flatnonzero(kinds == kind)
            hashes = [np.cumsum(_from_planes(table["hashes"][int(i)].as_py(), np.uint64), dtype=np.uint64) for i in at]
            counts = np.concatenate([_from_planes(table["counts"][int(i)].as_py(), np.uint32) for i in at])
            _, place = np.unique(np.concatenate(hashes), return_inverse=True)
            total = np.bincount(place, counts)[place].astype(np.uint64)
            ends = np.cumsum([len(h) for h in hashes])
            for i, low, high in zip(at, [0, *ends[:-1]], ends, strict=True):
                totals[i] = _planes(total[low:high])
        return table.select(["bucket", "part", "kind"]).append_column("totals", pa.array(totals, pa.binary()))

    own = rows.groupBy("bucket")
    if known is None:
        sent = own.applyInArrow(lambda table: send(table), _COUNTS)
    else:
        sent = own.cogroup(known.groupBy("bucket")).applyInArrow(lambda table, totals: send(table, totals), _COUNTS)
    totals = sent.repartition(buckets, "part").groupBy("part").applyInArrow(add_up, _TOTALS)
    return totals.repartition(buckets, "bucket")


def totals_of(table: pa.Table, kind: int) -> np.ndarray:
    """Totals of one kind for one bucket, in ascending order of the n-grams' hashes."""
    own = table.filter(pa.compute.equal(table["kind"], kind)).sort_by("part")
    found = [_from_planes(x.as_py(), np.uint64) for x in own["totals"]]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
