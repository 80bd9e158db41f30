"""Hard negatives: rows of another label that score nearly as high as a positive.

Some rows are anchors.  An anchor's positives are the best-scoring other rows of its
label, and each positive opens a window of scores just below its own; the best rows
of other labels in that window are its hard negatives.

The search is a secondary sort.  Every candidate becomes one packed key of anchor,
descending score and id.  Spark shuffles the keys by anchor and sorts them within
partitions, and an iterator reads the sorted keys once: a positive opens its window,
a negative is handed to all open windows that take it.  It remembers the windows of
one anchor only, never the rows.

Scores are made in blocks: vectors are stored in blocks of bounded size, and each
block of anchors meets each block of rows once for the positives and once for the
negatives.  A block sends on only its own first rows for each anchor and window, which
include all that can be among the first of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storehouse.sinks.staging import Staging

ANCHORS_AT_ONCE = 1024
ROWS_AT_ONCE = 2048
#: Components are kept within these bounds, so sums over ``EXACT_DIMENSIONS`` are exact.
LARGEST = float(1 << 20)
EXACT_DIMENSIONS = 1 << 12

#: Big-endian and without signs, so that the bytes sort like the numbers.
KEY = np.dtype([("anchor", ">u8"), ("below", ">u8"), ("negative", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and how near their scores lie."""

    positives: int = 5
    negatives: int = 5      #: for each positive
    least_percent: int = 80  #: of the positive's score that a negative reaches
    scale: int = 256        #: a component x counts as floor(scale * x)


def pack(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """Keys that sort by anchor, then from high to low scores, positives first, then by id."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"] = anchors.view(np.uint64) ^ _SIGN
    keys["below"] = ~(scores.view(np.uint64) ^ _SIGN)
    keys["negative"] = negative
    keys["id"] = ids.view(np.uint64) ^ _SIGN
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def unpack(keys: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, score, whether negative, and id of each key."""
    found = np.frombuffer(b"".join(keys.to_pylist()), KEY)
    anchors, below, ids = (found[c].astype(np.uint64) for c in ("anchor", "below", "id"))
    return zip((anchors ^ _SIGN).view(np.int64).tolist(), (~below ^ _SIGN).view(np.int64).tolist(),
               found["negative"].tolist(), (ids ^ _SIGN).view(np.int64).tolist())


class _Block:
    """Some vectors in order of their ids, each id once."""

    def __init__(self, rows: pa.StructArray, scale: int):
        ids, labels, vectors, *bars = rows.flatten()
        self.ids, self.labels = ids.to_numpy(), labels.to_numpy()
        sizes = pc.list_value_length(vectors).to_numpy()
        values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).clip(-LARGEST, LARGEST)
        self.matrix = np.zeros((len(sizes), sizes.max(initial=0)))
        self.matrix[np.arange(self.matrix.shape[1]) < sizes[:, None]] = values
        self.bars = bars[0].to_pylist() if bars else []
        once = np.flatnonzero(np.diff(self.ids, prepend=self.ids[0] - 1))
        if len(once) < len(self.ids):
            self.ids, self.labels, self.matrix = self.ids[once], self.labels[once], self.matrix[once]

    def scores(self, others: _Block) -> np.ndarray:
        """Inner products; a shorter vector counts as filled up with zeros."""
        size = min(self.matrix.shape[1], others.matrix.shape[1])
        total = np.zeros((len(self.ids), len(others.ids)), np.int64)
        for i in range(0, size, EXACT_DIMENSIONS):
            part = slice(i, min(i + EXACT_DIMENSIONS, size))
            total += (self.matrix[:, part] @ others.matrix[:, part].T).astype(np.int64)
        return total


def first_of_each(scores: np.ndarray, fits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest scores that fit in each row; ties go to the left."""
    if scores.shape[1] > count:
        fitting = np.where(fits, scores, np.iinfo(np.int64).min)
        bar = np.partition(fitting, -count, axis=1)[:, -count]
        fits = fits & (scores >= bar[:, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _meetings(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[_Block, _Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(_Block(column.slice(i, 1).flatten(), scale) for column in batch.columns)


def _in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` as arrays of about ``size``, sorted; rows with equal ids share a block."""
    blocks = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias(name)).select(name))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label",
                   mining: Mining = Mining()) -> DataFrame:
    """The hard negatives of every positive of every anchor.

    ``is_anchor`` tells which rows of ``vectors`` are anchors.  A score is the inner
    product of two vectors of whole numbers (see ``Mining.scale``).  Higher scores come
    first, and of equal ones the smaller id.  A negative of a positive with score p has
    a score from ``least_percent`` percent of p up to p.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such negatives has no row.

    Rows without an id, label or vector, or with a null or non-finite component, take
    no part.  Of rows with one id, the one with the smallest label, then vector, counts.
    """
    fine = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fine)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")))
    with Staging(vectors.sparkSession) as staging:
        anchors = staging.stage(
            rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.*"), "anchors")
        blocks = staging.stage(_in_blocks(rows.drop("is_anchor"), ROWS_AT_ONCE, "rows"), "vector-blocks")
        positives = staging.stage(_positives(anchors, blocks, mining), "positives")
        keys = _positive_keys(positives).union(_negative_keys(anchors, positives, blocks, mining))
        in_order = keys.repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")
        return _windows(in_order, mining).checkpoint()


def _positives(anchors: DataFrame, blocks: DataFrame, mining: Mining) -> DataFrame:
    """``anchor_id, score, id``: the first rows of each anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, many in _meetings(batches, mining.scale):
            scores = few.scores(many)
            fits = (few.labels[:, None] == many.labels) & (few.ids[:, None] != many.ids)
            row, column = first_of_each(scores, fits, mining.positives)
            yield pa.RecordBatch.from_arrays(
                [pa.array(few.ids[row]), pa.array(scores[row, column]), pa.array(many.ids[column])],
                ["anchor_id", "score", "id"])

    # Blocks of the stated anchors against blocks of all rows; Spark broadcasts the
    # anchors if they are few.
    met = _in_blocks(anchors, ANCHORS_AT_ONCE, "anchors").crossJoin(blocks)
    found = met.mapInArrow(run, "anchor_id long, score long, id long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("place", F.row_number().over(best))
            .filter(F.col("place") <= mining.positives).drop("place"))


def _positive_keys(positives: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, scores, ids = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pack(anchors, scores, False, ids)], ["key"])

    return positives.mapInArrow(run, "key binary")


def _negative_keys(anchors: DataFrame, positives: DataFrame, blocks: DataFrame, mining: Mining) -> DataFrame:
    """Keys of rows that may be among the first in the window of a positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, many in _meetings(batches, mining.scale):
            scores = few.scores(many)
            other = few.labels[:, None] != many.labels
            wanted = np.zeros(scores.shape, bool)
            for i in range(mining.positives):
                rows = np.array([r for r, bars in enumerate(few.bars) if len(bars) > i], np.int64)
                if not len(rows):
                    break
                bar = np.array([few.bars[r][i] for r in rows], np.int64)[:, None]
                near = (scores[rows] <= bar) & (100 * scores[rows] >= mining.least_percent * bar)
                row, column = first_of_each(scores[rows], near & other[rows], mining.negatives)
                wanted[rows[row], column] = True
            row, column = np.nonzero(wanted)
            yield pa.RecordBatch.from_arrays(
                [pack(few.ids[row], scores[row, column], True, many.ids[column])], ["key"])

    bars = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("bars"))
    met = _in_blocks(anchors.join(bars, "id"), ANCHORS_AT_ONCE, "anchors").crossJoin(blocks)
    return met.mapInArrow(run, "key binary")


def _windows(keys: DataFrame, mining: Mining) -> DataFrame:
    """Read sorted keys once and give each open window its first negatives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, score, negative, row in unpack(batch.column(0)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, top, taken = window
                    if taken < mining.negatives and mining.least_percent * top <= 100 * score:
                        window[2] += 1
                        found.append((anchor, positive, taken + 1, row, top, score))
            columns = zip(*found) if found else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                             schema=schema)

    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()),
                        ("negative_id", pa.int64()), ("positive_score", pa.int64()),
                        ("negative_score", pa.int64())])
    return keys.mapInArrow(run, "anchor_id long, positive_id long, rank int, negative_id long,"
                                " positive_score long, negative_score long")
