"""Mixing sources to target weights by Pareto order sampling.

A source whose target is 2.4 times its size takes two whole copies of every
document for certain, and 0.4 of its words more by a sample.  For the sample each
document draws a number u from a hash of its id and is ranked by its random odds
over its inclusion odds, (u / (1 - u)) / (p / (1 - p)).  The inclusion odds of a
document are those of its source, lowered for long documents and raised for short
ones, so that the sample spreads over many documents.  Documents are taken from
the lowest rank on until the next would exceed the words wanted.  A long document
there can leave a gap, which others of the following ranks fill; at the end the
document that comes nearest to the missing words may exceed them.  So every source
meets its target closely, and a rerun takes the same rows.

The cut in the ranking is found without sorting a source: word counts are summed
over slices of the ranking, and only the slice with the cut is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SLICES = 1 << 14
#: Times that a gap before the target is filled with documents that fit into it.
FILLS = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed and their like; null has none.

    Every word shrinks to one letter, so no array of all words is built.
    """
    letters = F.regexp_replace(text, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.length(F.translate(letters, " \t\n\v\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """The words each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Sources
    in code-point order, null last, take the weights in turn and share the words
    of all sources by them.  No target exceeds ``most_copies`` times its source;
    what that leaves over is shared again by weight among the others.

    With sources in order of cap over weight, those before some point get their
    cap and the rest share what remains, so running sums find the point.
    """
    everything = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
                .withColumn("cap", most_copies * F.col("source_size"))
                .withColumn("fills_at", F.col("cap") / F.col("weight")))
    by_level = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    # The first source that its level does not fill sets the level for all after it.
    levels = weighted.withColumn("level", F.when(level < F.col("fills_at"), level))
    shared = F.first("level", ignorenulls=True).over(by_level)
    return levels.select("source", "source_size", F.coalesce(
        F.col("weight") * shared, F.col("cap")).cast("double").alias("target"))


def _rank() -> Column:
    """Random odds over the document's inclusion odds, mapped to 0..1 in the same order."""
    draw, inclusion = F.col("draw"), F.col("inclusion")
    relative = F.sqrt(F.greatest("size", F.lit(1)) / F.greatest("mean_size", F.lit(1.0)))
    odds = draw * (1 - inclusion) * relative
    return odds / (odds + (1 - draw) * inclusion)


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           found_col: str = "mix", weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
           seed: int = 11) -> DataFrame:
    """``docs`` with a struct column ``found_col``: how often the mix takes each document.

    The column has ``size`` (words), ``source_size``, ``target`` and ``copies``.  A null
    source is a source of its own.  Documents without words take no part in the
    sample's size, yet are ranked and copied like the others.  Repeated rows of one
    id draw the same number; a cut between them takes all or none.
    """
    draw = (F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"), draw.alias("draw"))
    narrow = sized.select("source", "size", "draw").checkpoint()
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = source_targets(sources, weights, most_copies).withColumnRenamed("source", "of_source")
    means = sources.select(F.col("source").alias("mean_of"), "mean_size")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (targets.join(means, F.col("of_source").eqNullSafe(F.col("mean_of"))).drop("mean_of")
            .withColumn("whole", F.floor(times)).withColumn("inclusion", times - F.floor(times))
            .withColumn("missing", F.col("inclusion") * F.col("source_size"))
            .withColumn("cuts", F.array().cast(CUTS)).withColumn("pick", F.lit(None).cast(PICK)).checkpoint())
    for fill in range(FILLS + 1):
        most_words = F.col("missing") if fill else F.lit(float("inf"))
        plan = _cut(narrow, plan.withColumn("most_words", most_words)).checkpoint()
    plan = _with_pick(narrow, plan).checkpoint()
    taken = F.col("whole") + _sampled().cast("long")
    # A step of its own: next to ``row.*`` the names could mean the documents' columns.
    found = _of_source(sized, plan).withColumn("copies", taken).select(
        "row", F.struct("size", "source_size", "target", "copies").alias(found_col))
    return found.select("row.*", found_col)


CUTS = "array<struct<below:double,most_words:double>>"
PICK = "struct<off:double,rank:double,size:long>"


def _sampled() -> Column:
    """Whether one of the source's cuts takes the document, or it is the source's last pick."""
    rank = _rank()
    picked = (rank == F.col("pick.rank")) & (F.col("size") == F.col("pick.size"))
    return F.exists("cuts", lambda c: (rank < c.below) & (F.col("size") <= c.most_words)) | F.coalesce(picked, F.lit(False))


def _with_pick(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more document per source, if that brings it closer to its target.

    The document may exceed the missing words, by less than they are.
    """
    off = F.abs(F.col("size") - F.col("missing"))
    left = (_of_source(narrow, plan).filter("inclusion > 0 AND size > 0").filter(~_sampled())
            .filter(off < F.col("missing")))
    picks = left.groupBy(F.col("of_source").alias("pick_of")).agg(
        F.min(F.struct(off.cast("double").alias("off"), _rank().alias("rank"), "size")).alias("found"))
    return (plan.drop("pick").join(picks, F.col("of_source").eqNullSafe(F.col("pick_of")), "left")
            .withColumn("pick", F.col("found").cast(PICK)).drop("pick_of", "found"))


def _of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan of their source; the plan is broadcast if it has few rows."""
    return rows.join(F.broadcast(plan) if _few(plan) else plan,
                     rows["source"].eqNullSafe(plan["of_source"]))


def _few(sources: DataFrame, most: int = 100_000) -> bool:
    return sources.limit(most + 1).count() <= most


def _cut(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more cut: the first rank whose document exceeds the missing words.

    Only documents of up to ``most_words`` words that no cut has taken yet count.
    """
    ranked = (_of_source(narrow, plan).filter("inclusion > 0 AND size > 0 AND size <= most_words")
              .filter(~_sampled()).withColumn("rank", _rank())
              .withColumn("slice", F.floor(F.col("rank") * SLICES))
              .select("of_source", "size", "rank", "slice", "missing"))
    upto = Window.partitionBy("of_source").orderBy("slice")
    sums = (ranked.groupBy("of_source", "slice", "missing").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(upto) - F.col("words")))
    all_words = sums.groupBy("of_source").agg(F.sum("words").alias("words"))
    crossed = sums.filter("before <= missing AND before + words > missing").select(
        F.col("of_source").alias("cut_source"), F.col("slice").alias("cut_slice"), "before")
    inside = ranked.join(crossed, ranked["of_source"].eqNullSafe(crossed["cut_source"])
                         & (ranked["slice"] == crossed["cut_slice"]))
    running = F.col("before") + F.sum("size").over(
        Window.partitionBy("of_source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0))
    cuts = (inside.withColumn("running", running).groupBy("of_source").agg(
        F.min(F.when(F.col("running") > F.col("missing"), F.col("rank"))).alias("below"),
        F.coalesce(F.max(F.when(F.col("running") <= F.col("missing"), F.col("running"))),
                   F.first("before")).alias("words")))
    # A source without a crossing has too few words left: all of them are taken.
    found = all_words.join(cuts, all_words["of_source"].eqNullSafe(cuts["of_source"]), "left").select(
        all_words["of_source"].alias("found_source"), F.coalesce("below", F.lit(2.0)).alias("below"),
        F.coalesce(cuts["words"], all_words["words"]).alias("words"))
    cut = F.array(F.struct("below", "most_words"))
    return plan.join(found, plan["of_source"].eqNullSafe(found["found_source"]), "left").select(
        "of_source", "source_size", "mean_size", "target", "whole", "inclusion",
        (F.col("missing") - F.coalesce("words", F.lit(0))).alias("missing"),
        F.when(F.col("below").isNull(), F.col("cuts")).otherwise(F.concat("cuts", cut)).alias("cuts"), "pick")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document.

    One row per document: ``doc_id, size`` (words), ``source_size``, ``target`` (words
    wanted of its source) and ``taken`` (words taken, repeats counted).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return copies(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                               (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
