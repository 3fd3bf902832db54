"""What changed when a file was loaded again under another run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.payload import payload_map
from tracklake.schemas import LOAD_KEY


def compare_runs(raw: DataFrame) -> DataFrame:
    """Compare each run of a file with the run before it, row number by row number.

    A run's content is its latest load, and runs are ordered by the time of that
    load.  Returns a row per file and later run: ``previous_run``, the numbers of
    ``added_rows``, ``removed_rows``, ``changed_rows`` and ``unchanged_rows``, and
    ``changed_fields``, the payload keys whose values differ in some changed row.
    Payloads are compared as parsed, so the order of their keys does not matter,
    and repeated rows count once.

    Files of one run drop out before any record is shuffled, if the table of
    loads is small enough to broadcast.  Records are then grouped by row number,
    so a file of most records is spread over all tasks.
    """
    order = Window.partitionBy("source_file").orderBy("loaded_at", "run_identifier")
    loads = raw.groupBy(*LOAD_KEY).agg(F.max("loaded_at").alias("loaded_at")).select(
        "*", F.lag("run_identifier").over(order).alias("before"), F.lead("run_identifier").over(order).alias("after")
    )
    # A load is the later side of its own comparison and the earlier side of the next run's.
    own = F.when(F.col("before").isNotNull(), F.struct(F.col("run_identifier").alias("run"), F.lit(True).alias("later")))
    following = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("run"), F.lit(False).alias("later")))
    sides = loads.where("before is not null or after is not null").withColumn("sides", F.array_compact(F.array(own, following)))

    fields = F.array_sort(F.map_entries(payload_map(F.col("raw_payload"))))
    payload = F.struct(fields.alias("fields"), F.when(fields.isNull(), F.col("raw_payload")).alias("unreadable"))
    content = raw.join(sides.select(*LOAD_KEY, "loaded_at", "sides"), [*LOAD_KEY, "loaded_at"]).select(
        "source_file", "row_number", payload.alias("payload"), "sides"
    )
    content = content.select("source_file", "row_number", "payload", F.explode("sides").alias("side"))
    versions = lambda later: F.array_sort(F.collect_set(F.when(F.col("side.later") == later, F.col("payload"))))
    rows = content.groupBy("source_file", F.col("side.run").alias("run_identifier"), "row_number").agg(
        versions(True).alias("new"), versions(False).alias("old")
    )
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").when(F.col("new") == F.col("old"), "unchanged")
    values = lambda side: F.flatten(F.array_compact(F.col(f"{side}.fields")))
    differing = F.concat(F.array_except(values("new"), values("old")), F.array_except(values("old"), values("new")))
    keys = F.array_sort(F.array_distinct(F.transform(differing, lambda field: field["key"])))
    judged = rows.select(*LOAD_KEY, F.coalesce(change, F.lit("changed")).alias("change"), keys.alias("keys"))

    count = lambda kind: F.count_if(F.col("change") == kind).alias(f"{kind}_rows")
    changed = F.collect_set(F.when(F.col("change") == "changed", F.col("keys")))
    counted = judged.groupBy(*LOAD_KEY).agg(
        *map(count, ("added", "removed", "changed", "unchanged")), F.array_sort(F.array_distinct(F.flatten(changed))).alias("changed_fields")
    )
    return counted.join(loads.select(*LOAD_KEY, F.col("before").alias("previous_run")), LOAD_KEY).select(
        *LOAD_KEY, "previous_run", "added_rows", "removed_rows", "changed_rows", "unchanged_rows", "changed_fields"
    )
