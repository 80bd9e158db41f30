"""The operators as steps that turn one set of documents into the next.

Every step takes documents with ``doc_id``, ``text`` and ``source``, and any further
columns, and returns rows of the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.llm.contamination import contamination
from storehouse.llm.mixing import copies
from storehouse.llm.near_duplicates import Similarity, near_duplicates, with_set_id
from storehouse.llm.toxicity import fitted, toxicity


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score below 0.5, by a model fitted to ``labels`` (``doc_id, toxic``)."""
    scored = toxicity(docs.select(F.struct("*").alias("row"), "text"), fitted(docs, labels))
    return scored.filter("toxicity < 0.5").select("row.*")


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id if any has one.

    Groups depend on the texts alone, so different texts stay though they share an id
    or have none.  Of several rows with the chosen id in a group one stays.  Texts without words are no
    duplicates; only repeated ids among them are reduced to one row.
    """
    groups = near_duplicates(docs, like=like)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "set_id")).alias("first")
    kept = (groups.groupBy("group_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))).agg(first)
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.set_id").alias("kept_set")))
    rows = with_set_id(docs.select(F.struct("*").alias("row"), "doc_id", "text"), like)
    met = rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["set_id"] == kept["kept_set"]))
    return met.dropDuplicates(["kept_id", "kept_set"]).select("row.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no passage of ``benchmark`` (``item_id, text``)."""
    found = contamination(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.filter("found.n_hit = 0").select("row.*")


def mixed(docs: DataFrame) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = copies(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")).filter("mix.copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select("row.*")
