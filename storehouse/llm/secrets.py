"""Credentials in text: known forms, and random-looking strings by their entropy.

Everything is a column expression, so the scan is a single pass inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: Known forms by kind.  An access key has 18 characters at least, a hexadecimal
#: string 16.  An assignment has no minimum in its pattern: a short value is dropped
#: afterwards and still hides what it covers.
KNOWN = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
SHORTEST_ASSIGNED = 12
#: Random-looking strings by character class: candidates, and the bits per character
#: that some window of them must reach.
RANDOM = {
    "random_hex": (r"[0-9A-Fa-f]{24,}", 3.2),
    "random_base64": (r"[A-Za-z0-9+/_=-]{24,}", 3.9),
}
WINDOW = 20
#: A long candidate is read in pieces; finding a place in a string takes time with its length.
PIECE = 64
#: Candidates that are no secrets: no digit or no letter at all, placeholders,
#: and words joined by dashes, underscores or slashes, as in paths and names.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$",
           r"(?i)example|sample|placeholder|changeme|dummy|redacted|x{6}|0{8}|123456789",
           # Possessive, so that a path of any length needs no deep recursion.
           r"^(?:[A-Za-z]++|[0-9]++)(?:[-_/+=]++(?:[A-Za-z]++|[0-9]++))++$")

SPAN = "struct<start:int,place:int,kind:string,end:int>"
KINDS = [*KNOWN, *RANDOM]


def _placed(text: Column, pattern: str, found: Column) -> Column:
    """``start`` and ``value`` of the matches ``found`` of a pattern, in code points.

    The text between the matches and the matches themselves give the places.
    """
    none = F.array().cast("array<struct<start:int,value:string>>")
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(m["gap"])).alias("start"), m["value"].alias("value")))).alias("spans")))
    return F.when(F.size(found) > 0, placed["spans"]).otherwise(none)


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("place"),
                    F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def known_spans(text: Column, kind: str, found: Column) -> Column:
    matches = _placed(text, KNOWN[kind], found)
    if kind == "assign":
        matches = F.filter(matches, lambda m: F.length(
            F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= SHORTEST_ASSIGNED)
    return F.transform(matches, lambda m: _span(kind, m["start"], m["start"] + F.length(m["value"])))


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def random_part(value: Column, bits: float, window: int = WINDOW) -> Column:
    """First and last character of the windows whose entropy reaches ``bits``; null if none does.

    Each piece of the value is read together with the characters before it that
    share a window with it, from the front up to the first window found and from the
    end back to the last.
    """
    nothing = F.lit(None).cast("int")

    def whole(pieces: Column) -> Column:
        def end(i: Column, side: str) -> Column:
            before = F.when(i > 0, F.substring(F.get(pieces, i - 1), 1 - window, window - 1)).otherwise(F.lit(""))
            offset = F.when(i > 0, i * PIECE - window + 1).otherwise(F.lit(0))
            part = F.concat(before, F.get(pieces, i))
            # So many bits need so many different characters; most dull text ends here.
            varied = F.size(F.array_distinct(F.split(part, ""))) >= 2 ** bits
            return F.when(varied, offset + _random_part(part, bits, window)[side])

        def search(order: Column, side: str) -> Column:
            return F.aggregate(order, nothing, lambda done, i: F.when(done.isNotNull(), done).otherwise(end(i, side)))

        last = F.size(pieces) - 1
        first = search(F.sequence(F.lit(0), last), "first")
        return F.get(F.transform(F.array(first), lambda found: F.struct(found.alias("first"), F.when(
            found.isNotNull(), search(F.sequence(last, F.lit(0), F.lit(-1)), "last")).alias("last"))), F.lit(0))

    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.get(F.transform(F.array(pieces), whole), F.lit(0))


def _random_part(value: Column, bits: float, window: int) -> Column:
    """``random_part`` of a short value.

    The entropy of a window of w characters is log2(w) - sum(n log2 n) / w over its
    character counts n.  Moving on by one character changes the sum by what the
    leaving and the entering character contribute, so no window is counted anew.
    """
    def moved(done: Column, i: Column) -> Column:
        leaving = F.substring(value, i - window, F.lit(1))
        before = F.substring(value, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        rest = F.substring(value, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        out = F.when(i > window, _weight(_count(before, leaving)) - _weight(_count(before, leaving) - 1)
                     ).otherwise(F.lit(0.0))
        entered = _count(rest, F.substring(value, i, F.lit(1)))
        total = done["sum"] - out + _weight(entered + 1) - _weight(entered)
        high = (i >= window) & (F.log2(F.lit(float(window))) - total / window >= bits)
        return F.struct(total.alias("sum"),
                        F.coalesce(done["first"], F.when(high, i - window)).alias("first"),
                        F.when(high, i).otherwise(done["last"]).alias("last"))

    nothing = F.lit(None).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(value)),
                       F.struct(F.lit(0.0).alias("sum"), nothing.alias("first"), nothing.alias("last")), moved)


def random_spans(text: Column, kind: str, found: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    pattern, bits = RANDOM[kind]
    suspects = F.filter(_placed(text, pattern, found), lambda m: ~F.exists(
        F.array(*map(F.lit, allowed)), lambda a: F.regexp_like(m["value"], a)))
    parts = F.transform(suspects, lambda m: F.struct(m["start"].alias("start"),
                                                     random_part(m["value"], bits).alias("part")))
    return F.transform(F.filter(parts, lambda m: m["part"]["first"].isNotNull()), lambda m: _span(
        kind, m["start"] + m["part"]["first"], m["start"] + m["part"]["last"]))


def secrets(docs: DataFrame, text_col: str = "text", found_col: str = "secrets",
            allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with an array column of secrets: ``start, place, kind, end``, in order.

    Places are code points, the end exclusive; ``place`` orders kinds that start
    together.  Known forms are found from the left without overlap within a kind.
    A random-looking string is added unless a known form or a kind listed before it
    overlaps it, or an ``allowed`` pattern matches it.  A null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A column of its own, used several times below, so each pattern runs once.
    matched = f"{found_col}_matched"
    patterns = KNOWN | {kind: pattern for kind, (pattern, _) in RANDOM.items()}
    docs = docs.withColumn(matched, F.struct(*[
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in patterns.items()]))
    docs = docs.withColumn(found_col, F.concat(*[
        known_spans(text, kind, F.col(matched)[kind]) for kind in KNOWN]))
    for kind in RANDOM:
        added = F.filter(random_spans(text, kind, F.col(matched)[kind], allowed), lambda r: ~F.exists(
            found_col, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
        docs = docs.withColumn(found_col, F.concat(found_col, added))
    return docs.withColumn(found_col, F.array_sort(found_col)).drop(matched)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document.

    One row per document: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    known forms found; ``base_sha256`` over their ``kind:start:end``, joined by
    commas; and ``spans``, the same list with the random-looking strings.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = secrets(docs)
    known = F.filter("secrets", lambda s: s["place"] < len(KNOWN))
    counts = [_number(kind).alias(f"n_{kind}") for kind in KNOWN]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
