"""Removal of boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.storage import stored
from tracklake.session import work_dir

RATIO = 0.3
#: One-sided 99% point of the normal distribution.
CERTAINTY = 2.326


def html_lines(html: Column) -> Column:
    """The trimmed, non-empty text lines of a page; every tag ends a line."""
    bare = F.regexp_replace(F.coalesce(html.cast("string"), F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "\n")
    return F.array_remove(F.transform(F.split(bare, r"<[^>]*>|\n"), lambda line: F.trim(line)), "")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.lower(F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def least_share(n: Column, pages: Column, certainty: float = CERTAINTY) -> Column:
    """Wilson's lower bound of the share of a site's pages that have a line, seen on ``n`` of ``pages``."""
    share, doubt = n / pages, certainty**2 / pages
    return (share + doubt / 2 - F.sqrt(doubt * (share * (1 - share) + doubt / 4))) / (1 + doubt)


def without_boilerplate(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """Drop the lines that more than ``ratio`` of their host's pages surely have.

    ``pages`` has ``page_id``, ``host`` and ``lines`` (array of strings); other
    columns are ignored.  Returns a row per row: ``page_id``, ``host``,
    ``n_lines``, ``n_dropped`` and ``text``, the remaining lines in order.

    One rule serves hosts of every size: the lower confidence bound of a line's
    share of the pages has to exceed ``ratio``, and the line has to be on two
    pages.  The bound nears the share itself as a host grows.  Of 5 pages 4 are
    enough, while 2 of 2 are not, as they may be versions of one article.  Pages with equal lines count once, so copies of an article do not
    turn its text into boilerplate.  Null hosts are counted with the empty host,
    and null lines are none.

    A page has its lines once each in the counts, so at most (mean lines a page)
    / ``ratio`` lines of a host can be dropped.  That short list is joined to the
    host's pages; the lines themselves are never shuffled back together.
    """
    folder = work_dir(pages.sparkSession, "boilerplate")
    host, lines = F.coalesce(F.col("host"), F.lit("")), F.coalesce(F.col("lines"), F.array().cast("array<string>"))
    rows = pages.select("page_id", F.col("host").alias("own_host"), host.alias("host"), lines.alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    different = rows.select("host", F.xxhash64("lines").alias("page"), hashes.alias("hashes")).dropDuplicates(["host", "page"])
    # The null entry counts the page itself, in the same shuffle as its lines.
    counted = different.select("host", F.explode(F.array_append("hashes", F.lit(None))).alias("line"))
    counted = stored(counted.groupBy("host", "line").agg(F.count("*").alias("n")).where("n >= 2"), folder, "counts")
    totals = counted.where("line is null").select("host", F.col("n").alias("pages"))
    often = least_share(F.col("n"), F.col("pages")) > ratio
    common = counted.where("line is not null").join(totals, "host").where(often)
    common = stored(common.groupBy("host").agg(F.collect_list("line").alias("common")), folder, "common")
    listed = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(listed, F.xxhash64(line)))
    return (
        rows.join(common, "host", "left")
        .select("page_id", F.col("own_host").alias("host"), F.size("lines").alias("n_lines"), kept.alias("kept"))
        .select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
    )
