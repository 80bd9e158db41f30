"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  The search runs in steps, each a Spark job over all rows:

1. Every text becomes its shingle set, a fingerprint of that set and a MinHash
   signature.  Documents with equal sets form one class; only one row per class
   goes on, so exact copies cost nothing further.
2. Classes that agree in a band of their signatures meet.  Their signatures are
   compared batch by batch; a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below the chosen
   miss probability.
3. The surviving candidates form clusters.  Within a cluster the full shingle
   sets are compared, and only pairs at or above the threshold are linked.
4. Linked classes and their documents get the smallest document id they reach.

Groups of any size are compared in blocks (``groups``), and a block reports a
spanning set of links rather than all of them, so the rows written grow with the
number of documents, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm import groups, words
from storehouse.llm.components import connected_components
from storehouse.sinks.staging import Staging


@dataclass(frozen=True)
class Similarity:
    """What counts as near-duplicate and how it is searched."""

    shingle_words: int = 5
    percent: int = 80          #: linked from this Jaccard similarity on
    bands: int = 25
    band_hashes: int = 5
    miss_probability: float = 1e-6  #: of pruning a pair that belongs together

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    return np.unique(words.shingles(hashes, size))


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for the whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``count`` random hash functions, always the same."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 32, count, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    return factors, random.integers(0, 1 << 32, count, dtype=np.uint64).astype(np.uint32)


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each random function over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(values), 1024):
        hashed = values[i:i + 1024, None] * factors
        hashed += offsets
        hashed ^= hashed >> np.uint32(15)
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    return smallest


def fewest_matches(threshold: float, hashes: int, batch: int, miss: float) -> list[int]:
    """For each batch end, the fewest agreeing hashes with which a pair stays.

    With a uniform prior the similarity after m of n agreements has the density
    s^m (1-s)^(n-m), up to a constant.  A pair stays while the mass at or above
    ``threshold`` is at least ``miss``.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    fewest = []
    for seen in [*range(batch, hashes, batch), hashes]:
        agree = np.arange(seen + 1)[:, None]
        density = agree * np.log(grid) + (seen - agree) * np.log1p(-grid)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        above = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        fewest.append(int(np.argmax(above >= miss)))
    return fewest


def _documents_as_sets(docs: DataFrame, id_col: str, text_col: str, like: Similarity) -> DataFrame:
    """``doc_id, set_id, n_shingles, signature`` of every row; no words, no signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _functions(like.hashes)
        for batch in batches:
            ids, sizes, signatures = [], [], []
            for piece in words.pieces(batch.column(1)):
                for _, hashes in piece.documents():
                    found = shingle_set(hashes, like.shingle_words)
                    ids.append(fingerprint(found))
                    sizes.append(len(found))
                    signatures.append(signature(found, *functions).tobytes()
                                      if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "set_id", "n_shingles", "signature"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "doc_id long, set_id long, n_shingles long, signature binary"))


def _candidate_links(classes: DataFrame, like: Similarity) -> DataFrame:
    """Links between classes that may reach the threshold, judged by signatures."""
    width = 4 * like.band_hashes
    band = F.explode(F.expr(
        f"transform(sequence(0, {like.bands - 1}),"
        f" i -> xxhash64(i, substring(signature, i * {width} + 1, {width})))"))
    banded = classes.select("set_id", band.alias("bucket"))
    meetings = groups.meet_in_blocks(banded, "bucket", "set_id").join(
        classes.select("set_id", "signature"), "set_id")
    batch = 25
    fewest = fewest_matches(like.percent / 100, like.hashes, batch, like.miss_probability)

    def run(batches):
        for table, starts in groups.whole_groups(batches, "bucket", "low", "high"):
            own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
            signatures = _signature_rows(table, like)
            found = []
            for left, right in groups.pairs_within(starts, own, low, high):
                found.append(_unpruned(signatures, left, right, batch, fewest)[:2])
            yield _links(table.column("set_id").to_numpy(), found)

    return (groups.gathered(meetings, "bucket").mapInArrow(run, "left long, right long").distinct())


def _signature_rows(table: pa.Table, like: Similarity) -> np.ndarray:
    data = b"".join(table.column("signature").to_pylist())
    return np.frombuffer(data, np.uint32).reshape(table.num_rows, like.hashes)


def _unpruned(signatures, left, right, batch, fewest):
    """Pairs that no batch of hashes rules out, with their agreeing hashes."""
    agree = np.zeros(len(left), np.int64)
    for i, least in enumerate(fewest):
        part = signatures[:, i * batch:(i + 1) * batch]
        agree += (part[left] == part[right]).sum(axis=1)
        stay = agree >= least
        left, right, agree = left[stay], right[stay], agree[stay]
    return left, right, agree


def _links(ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Links that connect the same rows as all pairs found, one per row at most."""
    left = np.concatenate([p[0] for p in found]) if found else np.empty(0, np.int64)
    right = np.concatenate([p[1] for p in found]) if found else np.empty(0, np.int64)
    labels = groups.lowest_labels(len(ids), left, right)
    rows = np.flatnonzero(labels != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[labels[rows]]), pa.array(ids[rows])],
                                      ["left", "right"])


def _sets_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str,
             like: Similarity) -> DataFrame:
    """``set_id, shingles`` of the classes in ``wanted`` (``set_id, example``), from the texts."""

    def run(batches):
        for batch in batches:
            expected = batch.column(0).to_pylist()
            ids, sets = [], []
            for piece in words.pieces(batch.column(1)):
                for row, hashes in piece.documents():
                    found = shingle_set(hashes, like.shingle_words)
                    if fingerprint(found) == expected[row]:
                        ids.append(expected[row])
                        sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())],
                                             ["set_id", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("example"),
                        F.col(text_col).cast("binary").alias("text"))
    by_id = texts.join(wanted.select("set_id", "example"), "example").select("set_id", "text")
    # Classes in which no document has an id.
    by_set = (with_set_id(texts.filter("example IS NULL"), like).dropDuplicates(["set_id"])
              .join(wanted.filter("example IS NULL").select("set_id"), "set_id").select("set_id", "text"))
    return (by_id.union(by_set)
            .mapInArrow(run, "set_id long, shingles binary").dropDuplicates(["set_id"]))


def _confirmed_links(clusters: DataFrame, like: Similarity) -> DataFrame:
    """Links whose full shingle sets reach the threshold.

    ``clusters`` has ``cluster, set_id, signature, shingles``.
    """
    batch = 25
    fewest = fewest_matches(like.percent / 100, like.hashes, batch, like.miss_probability)

    def run(batches):
        for table, starts in groups.whole_groups(batches, "cluster", "low", "high"):
            own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
            signatures = _signature_rows(table, like)
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            joined = _Joined(table.num_rows)
            for left, right in groups.pairs_within(starts, own, low, high):
                left, right, agree = _unpruned(signatures, left, right, batch, fewest)
                likeliest = np.argsort(-agree, kind="stable")
                for a, b in zip(left[likeliest].tolist(), right[likeliest].tolist()):
                    if joined.root(a) != joined.root(b) and similar(sets[a], sets[b], like.percent):
                        joined.join(a, b)
            ids = table.column("set_id").to_numpy()
            links = np.array(joined.links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])],
                                             ["left", "right"])

    return groups.gathered(groups.meet_in_blocks(clusters, "cluster", "set_id"), "cluster").mapInArrow(
        run, "left long, right long")


class _Joined:
    """Rows joined so far, so that pairs already connected need no comparison."""

    def __init__(self, rows: int):
        self.parent = list(range(rows))
        self.links: list[tuple[int, int]] = []

    def root(self, row: int) -> int:
        while self.parent[row] != row:
            self.parent[row] = row = self.parent[self.parent[row]]
        return row

    def join(self, a: int, b: int) -> None:
        self.links.append((a, b))
        self.parent[self.root(a)] = self.root(b)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union; exact."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[place] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def with_set_id(docs: DataFrame, like: Similarity, text_col: str = "text") -> DataFrame:
    """``docs`` with ``set_id``, equal for texts of equal shingle sets."""

    @F.arrow_udf("long")
    def set_id(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(shingle_set(hashes, like.shingle_words))
                            for piece in words.pieces(column) for _, hashes in piece.documents()], pa.int64())

    return docs.withColumn("set_id", set_id(F.col(text_col).cast("binary")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    like: Similarity = Similarity()) -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of characters other than white space, A-Z read as a-z.  A text
    of fewer words than a shingle is one shingle; an empty or null text has none
    and is linked with nothing.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept,
    set_id, group_id``.  ``component_id`` is the smallest id that the document reaches over
    links, itself included; ``kept`` marks the document with that id, so repeated
    rows of one id are kept or dropped together.  A row without an id counts as
    kept only if no row of its group has one.  ``set_id`` is equal for texts with
    equal shingle sets, ``group_id`` for all linked texts, whatever their ids.
    """
    spark = docs.sparkSession
    with Staging(spark) as staging:
        sets = staging.stage(_documents_as_sets(docs, id_col, text_col, like), "shingle-sets")
        classes = staging.stage(
            sets.filter("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("example"), F.first("signature").alias("signature")),
            "shingle-classes")
        candidates = connected_components(_candidate_links(classes, like))
        clustered = candidates.withColumnRenamed("node", "set_id").withColumnRenamed("root", "cluster")
        members = classes.join(clustered, "set_id")
        with_sets = members.join(_sets_of(docs, members, id_col, text_col, like), "set_id")
        linked = connected_components(_confirmed_links(with_sets, like))
        result = _with_components(sets.drop("signature"), classes.drop("signature"), linked)
        return result.checkpoint()


def _with_components(sets: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    reached = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id")
    lowest = reached.groupBy("root").agg(F.min("example").alias("lowest"))
    of_class = (classes.join(reached.join(lowest, "root").select("set_id", "root", "lowest"), "set_id", "left")
                .select("set_id", "root", F.coalesce("lowest", "example").alias("lowest")))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return (sets.join(of_class, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "set_id", F.coalesce("root", "set_id").alias("group_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked from 85% common three-word shingles on, with their group.

    One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = near_duplicates(docs, like=Similarity(shingle_words=3, percent=85))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
