"""Report documents: dashboards and the saved queries their widgets show.

Documents are rows ``(doc_id, body)`` with a JSON body.  The export chooses
dashboards, follows widget references to saved queries (a semi join), removes
secret-named keys at any depth and writes canonical JSON plus a manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import documents as docfn
from tracklake.operators.ordering import positions


def reference_ids(dashboards: DataFrame) -> DataFrame:
    """One row per dashboard and distinct referenced query id."""
    # explode_outer: a plain explode lets Spark infer a "has widgets" filter
    # that parses every body once more; the NULL row it gives a dashboard
    # without widgets is dropped with the NULL ids.
    refs = dashboards.select(
        F.col("doc_id").alias("parent_id"), F.explode_outer(docfn.widget_query_ids(F.col("body"))).alias("query_id")
    )
    return refs.filter(F.col("query_id").isNotNull()).distinct()


def chosen_dashboards(dashboards: DataFrame) -> DataFrame:
    """Dashboards chosen for export: those not archived."""
    return dashboards.filter(docfn.is_archived(F.col("body")) == F.lit(False))


def distinct_references(dashboards: DataFrame) -> DataFrame:
    """Distinct query ids referred to by the chosen dashboards."""
    return reference_ids(chosen_dashboards(dashboards)).select("query_id").distinct()


def select_referenced(dashboards: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Each saved query a chosen dashboard refers to, once.

    The lookup is a left join from the distinct ids, so an id without a saved
    query raises an error naming it when the result is computed.
    """
    ids = distinct_references(dashboards)
    joined = ids.join(saved_queries, ids.query_id == saved_queries.doc_id, "left")
    missing = F.raise_error(F.concat(F.lit("referred saved query does not exist: "), F.col("query_id")))
    # In a filter, the check runs whichever columns are read.
    found = F.when(F.col("doc_id").isNull(), missing.cast("boolean")).otherwise(F.lit(True))
    return joined.filter(found).select("doc_id", "body")


def dangling_references(dashboards: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Dashboard widgets referring to saved queries that do not exist."""
    refs = reference_ids(dashboards)
    dangling = refs.join(saved_queries, refs.query_id == saved_queries.doc_id, "left_anti")
    flags = dashboards.select(F.col("doc_id").alias("parent_id"), docfn.is_archived(F.col("body")).alias("is_archived"))
    return dangling.join(flags, "parent_id").select("parent_id", "query_id", "is_archived")


def all_documents(dashboards: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Both tables as one (kind, doc_id, body) table."""
    return dashboards.select(F.lit("dashboard").alias("kind"), "doc_id", "body").unionByName(
        saved_queries.select(F.lit("query").alias("kind"), "doc_id", "body")
    )


def redact(docs: DataFrame) -> DataFrame:
    """Remove secret-named keys at any depth from every body."""
    return docs.withColumn("body", docfn.redact_secrets(F.col("body")))


def canonical(docs: DataFrame) -> DataFrame:
    """Every body as compact JSON with keys sorted at every depth."""
    return docs.withColumn("body", docfn.canonical_json(F.col("body")))


def export_set(dashboards: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """The exported documents: chosen dashboards and the queries they refer
    to, each once, redacted and canonical."""
    parents = chosen_dashboards(dashboards).select(F.lit("dashboard").alias("kind"), "doc_id", "body")
    children = select_referenced(dashboards, saved_queries).select(F.lit("query").alias("kind"), "doc_id", "body")
    return redact(parents.unionByName(children))


def manifest(dashboards: DataFrame) -> DataFrame:
    """Exported ids: dashboards in binary text order, queries by numeric value."""
    parents = chosen_dashboards(dashboards).select(
        F.lit("dashboards").alias("kind"), "doc_id", F.lit(None).cast("decimal(38,0)").alias("num")
    )
    children = distinct_references(dashboards).select(
        F.lit("queries").alias("kind"),
        F.col("query_id").alias("doc_id"),
        F.col("query_id").cast("decimal(38,0)").alias("num"),
    )
    ids = parents.unionByName(children)
    placed = positions(ids, ["kind"], [F.col("num"), F.col("doc_id")])
    return placed.select("kind", "position", "doc_id")


def write_export(exported: DataFrame, manifest_df: DataFrame, out_dir: str) -> None:
    """Write documents as JSON lines under ``kind=dashboard|query`` and the manifest."""
    exported.select("kind", "doc_id", "body").write.mode("overwrite").partitionBy("kind").json(
        f"{out_dir}/documents"
    )
    manifest_df.write.mode("overwrite").json(f"{out_dir}/manifest")


class ExportError(ValueError):
    """Raised when an export chooses no dashboard."""
