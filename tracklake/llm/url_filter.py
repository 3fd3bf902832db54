"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; the path goes on to the next ``?`` or ``#``.
    """
    rest = F.regexp_extract(url.cast("string"), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of each page's URL.

    ``pages`` has ``page_id`` and ``url``.  ``rules`` has ``host``, ``path`` and
    ``verdict``; a rule fits its host and all subdomains where the URL's path
    starts with the rule's.  The longest fitting rule wins, of equally long ones
    that with the longer host, then ``block``.  Returns a row per page:
    ``page_id``, ``host``, ``path``, ``rule`` (host and path joined, else null)
    and ``verdict`` (``default`` without a rule).  Rules with a null host, path
    or verdict are ignored, as are other columns.

    Each distinct (host, path) is expanded into host suffixes and path prefixes
    up to a ``/``, no deeper than any rule.  They meet the rules in an equi-join
    on a short hash; the full digest and the rest of the rule's path are
    compared after it.
    """
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    expression = F.concat("host", F.lit("\n"), folder)
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    keyed = rules.select(
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.when(F.col("verdict") == "block", 1).otherwise(0).alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
        F.col("path").alias("rule_path"),
        F.sha2(expression, 256).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    depth = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(1)).alias("folders"),
    ).first()

    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    tails = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth["labels"]))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    heads = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(depth["folders"]))),
        lambda n: F.array_join(F.concat(F.slice(parts, 1, n - 1), F.array(F.lit(""))), "/"),
    )
    urls = judged.select("host", "path").distinct()
    urls = urls.select("host", "path", F.explode(tails).alias("tail"), heads.alias("heads"))
    urls = urls.select("host", "path", "tail", F.explode("heads").alias("head"))
    urls = urls.select("host", "path", F.sha2(F.concat("tail", F.lit("\n"), "head"), 256).alias("full"))
    fits = (F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    met = urls.withColumn("short", F.substring("full", 1, PREFIX_DIGITS)).join(keyed, "short").where(fits)
    best = met.groupBy("host", "path").agg(F.max("found").alias("found"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
