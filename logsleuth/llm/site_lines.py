"""Removal of lines that a site repeats on its pages.

For every site, the pages that contain a line are divided by all pages of the site; lines above a
ratio are boilerplate.  A site can have only so many of them (the mean number of lines of its pages,
divided by the ratio), so they fit in one row per site, and each page is cleaned by a join with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsleuth.session import new_run_dir

#: Share of a site's pages above which a line is boilerplate, and pages it must be on at least.
RATIO, LEAST_PAGES = 0.3, 3

#: All white space; a line is compared without any around it.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
BREAKS = r"(?i)<\s*/?\s*(?:p|div|li|ul|ol|br|hr|h[1-6]|table|tr|td|th|nav|article|section|header|footer|title|head|body|html|blockquote|pre)\b[^>]*>"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def html_lines(html: Column) -> Column:
    """Visible text of an HTML page, one line per block element; null gives an empty text."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    return F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), "<[^>]*>", "")


def drop_site_lines(
    pages: DataFrame, key: str = "page_id", host: str = "host", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Clean each page's text of the lines that more than ``ratio`` of its site's pages contain.

    Lines are compared without surrounding white space; blank ones are left out.  A line must also be on
    ``least_pages`` pages, so sites with fewer pages stay whole.  Null texts count as empty, and pages
    without a host form one site.  Every row counts as a page, repeated ones too.  Returns ``key``, ``host``,
    ``n_lines``, ``n_dropped`` and ``text`` (the lines that stay).
    """
    lines = F.filter(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"[\r\n]+"), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")
    rows = pages.select(F.col(key).alias("key"), F.coalesce(F.col(host), F.lit("")).alias("site"), lines.alias("lines"))
    held = F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))))
    counts = rows.select("site", held.alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    totals = rows.groupBy("site").agg(F.count("*").alias("all_pages"))
    repeated = (
        counts.join(totals, "site").where(F.col("pages") > ratio * F.col("all_pages"))
        .groupBy("site").agg(F.collect_set("line").alias("repeated"))
    )
    # Written first, so that Spark knows its size when it chooses how to join the pages.
    path = new_run_dir(pages.sparkSession, "site-lines")
    repeated.write.parquet(path)
    repeated = pages.sparkSession.read.schema("site string, repeated array<bigint>").parquet(path)
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<bigint>")), F.xxhash64(line)))
    return (
        rows.join(repeated, "site", "left")
        .select("key", "site", F.size("lines").alias("n_lines"), F.explode(F.array(kept)).alias("kept"))
        .select(F.col("key").alias(key), F.col("site").alias("host"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
    )
