"""Boilerplate lines: those that stand on a large share of a site's pages."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line on more than this share of its site's pages is boilerplate ...
BOILERPLATE_RATIO = 0.3
#: ... if it stands on this many different pages at least.
FEWEST_PAGES = 2
#: A site with more than one page in so many is spread over as many tasks.
SPREAD = 256

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|noscript|template|title)\b.*?</\1\s*>"
_INLINE = r"(?i)</?(?:a|abbr|b|bdi|bdo|cite|code|em|font|i|kbd|mark|q|s|small|span|strong|sub|sup|time|u|var)(?:\s[^>]*)?>"
_REFERENCE = r"&(#0*[0-9]{1,7}|#[xX]0*[0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"


def host(url: Column) -> Column:
    """The host of an absolute address in lower case, else null."""
    name = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.nullif(name, F.lit("")))


def decoded(text: Column) -> Column:
    """``text`` with its character references, named or by number, replaced by their characters."""
    named = F.from_json(F.lit(json.dumps({n[:-1]: c for n, c in html5.items() if n.endswith(";")})), "map<string,string>")

    def start_decoded(part: Column) -> Column:
        name = F.regexp_extract(part, "^" + _REFERENCE, 1)
        digits = F.regexp_extract(name, "^#[xX]?([0-9a-fA-F]+)$", 1)
        code = F.when(name.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
        found = F.when(digits != "", char).otherwise(F.try_element_at(named, name))
        return F.when((name == "") | found.isNull(), part).otherwise(
            F.concat(found, F.substr(part, F.length(name) + F.lit(3))))

    parts = F.transform(F.split(text, f"(?={_REFERENCE})"), start_decoded)
    return F.when(F.contains(text, F.lit("&")), F.array_join(parts, "")).otherwise(text)


def html_lines(html: Column) -> Column:
    """Visible lines of a page: text between block tags, white space collapsed."""
    text = F.regexp_replace(html, _UNSEEN, "\n")
    # Single spaces, by far the most white space, are left as they are.
    text = F.regexp_replace(F.regexp_replace(text, r"[\t\n\x0B\f\r]\s*| \s+", " "), _INLINE, "")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", "\n"), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(F.translate(decoded(line), "\u00a0", " "))),
                    lambda line: line != "")


def without_boilerplate(pages: DataFrame, site: Column, lines: Column, ratio: float = BOILERPLATE_RATIO,
                        fewest_pages: int = FEWEST_PAGES, found_col: str = "lines") -> DataFrame:
    """``pages`` with a struct column: ``kept`` lines, and ``n_lines`` before.

    For every site the different pages that hold a line are counted and divided by the
    site's different pages, so a repeated page does not make its own text boilerplate.
    A line above ``ratio`` goes from all pages of the site.  Pages without a site keep
    all lines; a null page has none.

    Lines are counted by hash, before and after the shuffle.  The boilerplate lines
    of a site number at most the mean lines of a page over ``ratio``, so they fit one
    row per site, and that row joins the pages.  The pages of large sites, of which
    there are fewer than ``SPREAD``, and those without a site join in many tasks.
    """
    rows = pages.select(F.struct("*").alias("row"), site.alias("site"),
                        F.coalesce(lines, F.array().cast("array<string>")).alias("line_texts"))
    hashed = rows.filter("site IS NOT NULL").select(
        "site", F.array_distinct(F.transform("line_texts", lambda line: F.xxhash64(line))).alias("hashes")).distinct()
    totals = hashed.groupBy("site").agg(F.count("*").alias("pages"))
    # The outer form leaves the pages unfiltered, so both counts read the same shuffled rows.
    counted = (hashed.select("site", F.explode_outer("hashes").alias("line"))
               .groupBy("site", "line").agg(F.count("*").alias("on_pages"))
               .filter(F.col("line").isNotNull() & (F.col("on_pages") >= fewest_pages)))
    repeated = (counted.join(totals, "site").filter(F.col("on_pages") > ratio * F.col("pages"))
                .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))
    large = F.col("site").isNull() | F.col("site").isin(_large_sites(pages.select(site.alias("site"))))
    spread = F.pmod(F.xxhash64("line_texts"), F.lit(SPREAD))
    rows = rows.withColumn("share", F.when(large, spread).otherwise(F.lit(0)))
    repeated = repeated.withColumn("share", F.explode(F.when(large, F.sequence(F.lit(0), F.lit(SPREAD - 1)))
                                                      .otherwise(F.array(F.lit(0)))))
    kept = F.when(F.col("boilerplate").isNull(), F.col("line_texts")).otherwise(F.filter(
        "line_texts", lambda line: ~F.array_contains("boilerplate", F.xxhash64(line))))
    return rows.join(repeated, ["site", "share"], "left").select("row.*", F.struct(
        kept.alias("kept"), F.size("line_texts").alias("n_lines")).alias(found_col))


def _large_sites(sites: DataFrame) -> list[str]:
    """Sites with more than one page in ``SPREAD``: fewer than ``SPREAD`` of them."""
    counts = sites.groupBy("site").agg(F.count("*").alias("pages"))
    total = counts.agg(F.sum("pages")).first()[0] or 0
    return [r.site for r in counts.filter((F.col("pages") > total / SPREAD) & F.col("site").isNotNull()).collect()]


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text of every page without its site's boilerplate lines.

    One row per page: ``page_id, host, text`` (kept lines), ``n_lines`` and ``n_dropped``.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    found = without_boilerplate(pages, host(F.col("url")), html_lines(F.col("html")))
    return found.select("page_id", host(F.col("url")).alias("host"), F.array_join("lines.kept", "\n").alias("text"),
                        F.col("lines.n_lines").cast("long").alias("n_lines"),
                        (F.col("lines.n_lines") - F.size("lines.kept")).cast("long").alias("n_dropped"))
