"""Comparing the members of groups of any size, in blocks of bounded size.

A group of candidates (a signature bucket, a cluster) may hold a large part of
all rows.  ``meet_in_blocks`` splits such a group and sends every two of its
blocks to one place, so a task holds two blocks at most and all pairs still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512
PAIRS_AT_ONCE = 1 << 17


def meet_in_blocks(members: DataFrame, group: str, member: str,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Members of groups of two or more with the columns ``own``, ``low`` and ``high``.

    A group of up to ``block_rows`` members has the single meeting (0, 0).  A
    larger one is cut into blocks by a hash of the member; each of its members
    occurs once for every block it has to meet.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    return (members.join(sizes, group)
            .withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other"))
            .withColumn("high", F.greatest("own", "other"))
            .drop("members", "blocks", "other"))


def gathered(meetings: DataFrame, group: str) -> DataFrame:
    """Each meeting's rows in one partition, next to each other."""
    keys = [group, "low", "high"]
    return meetings.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys``, with the first row of each group."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch, keys)
        if rest and not _same(rest[-1], batch, keys):
            yield _group_table(rest, keys)
            rest = []
        if len(starts) > 1:
            cut = int(starts[-1])
            yield _group_table([*rest, batch.slice(0, cut)], keys)
            rest = [batch.slice(cut)]
        else:
            rest.append(batch)
    if rest:
        yield _group_table(rest, keys)


def _columns(batch, keys) -> list[np.ndarray]:
    return [batch.column(k).to_numpy(zero_copy_only=False)
            if isinstance(batch, pa.RecordBatch) else batch.column(k).to_numpy() for k in keys]


def _starts(batch, keys) -> np.ndarray:
    new = np.zeros(batch.num_rows, bool)
    new[0] = True
    for values in _columns(batch, keys):
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same(before: pa.RecordBatch, after: pa.RecordBatch, keys) -> bool:
    return all(before.column(k)[before.num_rows - 1].as_py() == after.column(k)[0].as_py()
               for k in keys)


def _group_table(parts: list[pa.RecordBatch], keys) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    return table, _starts(table, keys)


def pairs_within(starts: np.ndarray, own: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that meet in each group, some at a time.

    Where two blocks meet, only pairs across them count: those within a block
    have a meeting of their own.
    """
    rows = len(own)
    ends = np.repeat(np.append(starts[1:], rows), np.diff(starts, append=rows))
    partners = ends - np.arange(rows) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    row = 0
    while row < rows:
        last = int(np.searchsorted(total, total[row] + PAIRS_AT_ONCE, "right")) - 1
        last = min(max(last, row + 1), rows)
        count = partners[row:last]
        left = np.repeat(np.arange(row, last), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(total[row:last] - total[row], count)
        met = (low[left] == high[left]) | (own[left] != own[right])
        yield left[met], right[met]
        row = last


def lowest_labels(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row the lowest row that the links (left, right) lead to."""
    labels = np.arange(rows)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
