"""Every warehouse job as a function of (spark, folder of input tables).

Each function reads the Parquet input tables it needs from ``tables_dir`` and
returns the job's result as a lazy DataFrame.  Jobs that write also take their
output folder from the session's shared checkpoint folder (see
:func:`tracklake.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import tables
from tracklake.operators import marts, quality, reports, staging, tracks
from tracklake.plans import models as model_plans
from tracklake.schemas import RUN_KEY, TYPE_KEY


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_records(spark, tables_dir)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_ledger(spark, tables_dir)


# --- staging ---------------------------------------------------------------


def stg_trajectory_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view of the raw records."""
    return staging.stg_trajectory_records(_raw(spark, tables_dir))


def stg_load_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the load ledger."""
    return staging.stg_load_metadata(_ledger(spark, tables_dir))


def payload_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten standard payload fields of every raw record as text."""
    return staging.payload_fields(_raw(spark, tables_dir))


def to_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payload measurement texts with their strict decimal value."""
    return staging.numeric_texts(_raw(spark, tables_dir))


def to_observed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payload time texts with their zoneless timestamp."""
    return staging.time_texts(_raw(spark, tables_dir))


# --- marts -----------------------------------------------------------------


def file_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, run, date and area measures of the staged records."""
    return marts.file_run_metrics(stg_trajectory_records(spark, tables_dir))


def fct_trajectory_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run mart (flagship query)."""
    return marts.fct_trajectory_runs(
        stg_trajectory_records(spark, tables_dir), stg_load_metadata(spark, tables_dir)
    )


def vehicle_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle-type mart."""
    return marts.vehicle_type_metrics(stg_trajectory_records(spark, tables_dir))


def approx_vehicle_count_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run mart counts with an approximate distinct vehicle count."""
    return marts.approx_vehicle_counts(stg_trajectory_records(spark, tables_dir), RUN_KEY)


def approx_vehicle_count_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-type mart counts with an approximate distinct vehicle count."""
    return marts.approx_vehicle_counts(stg_trajectory_records(spark, tables_dir), TYPE_KEY)


# --- reports ---------------------------------------------------------------


def runs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report over the run mart."""
    return reports.runs_summary(fct_trajectory_runs(spark, tables_dir))


def vehicle_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report over the vehicle-type mart."""
    return reports.vehicle_type_counts(vehicle_type_metrics(spark, tables_dir))


def trajectory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report: observation span and records per date, area and run."""
    return reports.trajectory_coverage(fct_trajectory_runs(spark, tables_dir))


def distance_traveled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report: distance travelled per date, area, run and vehicle type."""
    return tracks.distance_traveled(stg_trajectory_records(spark, tables_dir))


def traffic_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report: vehicles and mean speed per area, run and quarter of an hour."""
    return tracks.traffic_by_interval(stg_trajectory_records(spark, tables_dir))


def fct_vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart of single vehicles."""
    return tracks.vehicle_tracks(stg_trajectory_records(spark, tables_dir))


def traffic_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, distance, time and mean speed per area, run, hour and map cell."""
    return tracks.traffic_map(stg_trajectory_records(spark, tables_dir))


def resample_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position per second of every track."""
    return tracks.resampled_tracks(stg_trajectory_records(spark, tables_dir))


# --- quality ---------------------------------------------------------------


def _models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return model_plans.build_models(_raw(spark, tables_dir), _ledger(spark, tables_dir))


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 live not-null rules with their failure counts, also of a run that they fail.

    The failing rows are stored in a fresh audit folder before the gate decides
    (see :func:`tracklake.operators.quality.checked`).
    """
    from tracklake.session import work_dir

    try:
        return quality.checked(_models(spark, tables_dir), quality.LIVE_RULES, work_dir(spark, "failures"))
    except quality.QualityGateError as error:
        return error.results


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the 20 live rules and the 11 wide-recording rules."""
    from tracklake.operators import wide

    models = _models(spark, tables_dir)
    live = quality.null_counts(models, quality.LIVE_RULES)
    lines = tables.wide_lines(spark, tables_dir)
    legacy = quality.null_counts(
        {"tracks": wide.read_wide_tracks(lines), "samples": wide.unpivot_samples(lines)},
        quality.LEGACY_RULES,
    )
    return live.unionByName(legacy)


def store_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every failing row with its rule (replacing earlier stored failures)
    and return the stored failures summarised per rule and row key."""
    from tracklake.session import work_dir

    path = work_dir(spark, "failures")
    quality.store_failures(quality.failing_rows(_models(spark, tables_dir), quality.LIVE_RULES), path)
    return quality.failure_summary(quality.read_stored_failures(spark, path))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the run passes, and which error rules failed."""
    return quality.quality_gate(model_plans.live_check_results(_models(spark, tables_dir)))


def enforce_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate natural keys in the raw records and the ledger."""
    return quality.duplicate_keys(_raw(spark, tables_dir), _ledger(spark, tables_dir))


def unledgered_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose records have no ledger row."""
    return quality.unledgered_loads(_raw(spark, tables_dir), _ledger(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row beside the records stored for its load, with lateness."""
    from tracklake.operators import audit

    return audit.load_history(_raw(spark, tables_dir), _ledger(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: loads and those that arrived more than a day after their date."""
    from tracklake.operators import audit

    return audit.late_loads(load_history(spark, tables_dir))


# --- wide recordings -------------------------------------------------------


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.wide_lines(spark, tables_dir)


def read_wide_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four track fields of every wide data line."""
    from tracklake.operators import wide

    return wide.read_wide_tracks(_wide(spark, tables_dir))


def read_wide_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample part of every wide data line as a list of texts."""
    from tracklake.operators import wide

    return wide.read_wide_tail(_wide(spark, tables_dir))


def max_row_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wide file, the widest tail and its number of sample slots."""
    from tracklake.operators import wide

    return wide.max_row_width(_wide(spark, tables_dir))


def pad_ragged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tails padded with NULLs to their file's widest tail."""
    from tracklake.operators import wide

    return wide.pad_ragged(_wide(spark, tables_dir))


def unpivot_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tails cut into six-field samples keyed by track id."""
    from tracklake.operators import wide

    return wide.unpivot_samples(_wide(spark, tables_dir))


def drop_all_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples without those whose six measurements are all NULL."""
    from tracklake.operators import wide

    return wide.drop_all_null_rows(wide.unpivot_samples(_wide(spark, tables_dir)))


def drop_all_zero_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples without all-NULL and all-zero measurements."""
    from tracklake.operators import wide

    return wide.drop_all_zero_rows(wide.drop_all_null_rows(wide.unpivot_samples(_wide(spark, tables_dir))))


def wide_file_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wide file: vehicles, kept samples, mean speeds, longest elapsed time."""
    from tracklake.operators import wide

    return wide.wide_file_metrics(_wide(spark, tables_dir))


def wide_to_narrow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow observation rows from wide recordings."""
    from tracklake.operators import wide

    return wide.wide_to_narrow_records(_wide(spark, tables_dir))


def reshape_wide_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the track table and the long sample table of the wide recordings
    and return the stored samples."""
    from tracklake.operators import wide
    from tracklake.session import work_dir
    from tracklake.sources import wide_store

    lines = _wide(spark, tables_dir)
    out = work_dir(spark, "wide")
    wide_store.append_tracks(wide.tracks_table(lines), f"{out}/tracks")
    wide_store.write_samples(
        wide.reshape_samples(lines), f"{out}/samples", cluster=("source_file", "track_id", "line_number")
    )
    return wide_store.read_samples(spark, f"{out}/samples")


def write_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the wide track rows to a new track table and read it back."""
    from tracklake.operators import wide
    from tracklake.session import work_dir
    from tracklake.sources import wide_store

    path = f"{work_dir(spark, 'tracks')}/tracks"
    wide_store.append_tracks(wide.read_wide_tracks(_wide(spark, tables_dir)), path)
    return wide_store.read_tracks(spark, path)


def write_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned samples as one clustered table and read it back."""
    from tracklake.operators import wide
    from tracklake.session import work_dir
    from tracklake.sources import wide_store

    path = f"{work_dir(spark, 'samples')}/samples"
    wide_store.write_samples(wide.reshape_samples(_wide(spark, tables_dir)), path)
    return wide_store.read_samples(spark, path)


# --- report documents ------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_table(spark, tables_dir, "dashboards"), tables.read_table(spark, tables_dir, "saved_queries")


def extract_reference_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard, the saved-query ids its widgets show."""
    from tracklake.operators import documents

    return documents.reference_ids(_docs(spark, tables_dir)[0])


def distinct_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct saved-query ids of the chosen dashboards."""
    from tracklake.operators import documents

    return documents.distinct_references(_docs(spark, tables_dir)[0])


def select_referenced_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved queries referred to by chosen dashboards; a missing one fails."""
    from tracklake.operators import documents

    return documents.select_referenced(*_docs(spark, tables_dir))


def find_dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets referring to saved queries that do not exist."""
    from tracklake.operators import documents

    return documents.dangling_references(*_docs(spark, tables_dir))


def redact_secret_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with secret-named keys removed at any depth."""
    from tracklake.operators import documents

    return documents.redact(documents.all_documents(*_docs(spark, tables_dir)))


def canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as canonical compact JSON."""
    from tracklake.operators import documents

    return documents.canonical(documents.all_documents(*_docs(spark, tables_dir)))


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported ids: dashboards in text order, queries in numeric order."""
    from tracklake.operators import documents

    return documents.manifest(_docs(spark, tables_dir)[0])


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export chosen dashboards and their queries, redacted, with a manifest;
    return the written documents read back."""
    from tracklake.operators import documents
    from tracklake.session import work_dir

    dashboards, saved = _docs(spark, tables_dir)
    if documents.chosen_dashboards(dashboards).limit(1).count() == 0:
        raise documents.ExportError("no dashboard is chosen for export")
    out = work_dir(spark, "export")
    documents.write_export(documents.export_set(dashboards, saved), documents.manifest(dashboards), out)
    return spark.read.schema("doc_id string, body string, kind string").json(f"{out}/documents").select(
        "kind", "doc_id", "body"
    )


# --- landing listing -------------------------------------------------------


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing_files table as a listing (path, size, modification time)."""
    return tables.read_table(spark, tables_dir, "landing_files").select("source_path", "byte_size", "modified_at")


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load request, the landing files its pattern matches, in load order."""
    from tracklake.sources import landing

    return landing.match_requests(tables.read_table(spark, tables_dir, "load_requests"), _listing(spark, tables_dir))


def skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested files whose (base name, run) is not yet in the ledger."""
    from pyspark.sql import functions as F

    from tracklake.sources import landing

    requests = tables.read_table(spark, tables_dir, "load_requests")
    pairs = landing.match_requests(requests, _listing(spark, tables_dir)).filter(F.col("position") > 0)
    with_run = pairs.join(requests.select("request_id", "run_identifier"), "request_id")
    return with_run.join(
        _ledger(spark, tables_dir).select("source_file", "run_identifier"),
        ["source_file", "run_identifier"],
        "left_anti",
    ).select("request_id", "source_path", "source_file")


def to_dataset_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's configured date text as a date; unset forms are NULL."""
    from tracklake.functions.casts import strict_date

    requests = tables.read_table(spark, tables_dir, "load_requests")
    return requests.select("request_id", strict_date(requests.dataset_date).alias("dataset_date"))


# --- raw layer and views ---------------------------------------------------


def read_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records partitioned by run and file into a new raw layer
    and read them back with the declared schema."""
    from tracklake.plans import warehouse
    from tracklake.session import work_dir
    from tracklake.sources import raw_layer

    root = work_dir(spark, "raw-layer")
    warehouse.seed_tables(_raw(spark, tables_dir), _ledger(spark, tables_dir), root)
    return raw_layer.read_records(spark, root)


def append_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a ledger row for every stored load that lacks one; return the
    rows appended."""
    from tracklake.session import work_dir
    from tracklake.sources import raw_layer

    root = work_dir(spark, "ledger")
    raw_layer.append_ledger(_ledger(spark, tables_dir), root)
    before = raw_layer.read_ledger(spark, root)
    missing = raw_layer.missing_ledger_rows(_raw(spark, tables_dir), before).checkpoint()
    raw_layer.append_ledger(missing, root)
    return missing


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging and mart views over a raw layer holding the input
    tables, and count the rows each view returns."""
    from tracklake.plans import warehouse
    from tracklake.session import work_dir

    root = work_dir(spark, "views")
    warehouse.seed_tables(_raw(spark, tables_dir), _ledger(spark, tables_dir), root)
    warehouse.publish_views(spark, root)
    return warehouse.view_row_counts(spark)


def create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new warehouse, store the input tables in it and create it again;
    list its tables and views with their rows after both creations."""
    from pyspark.sql import functions as F

    from tracklake.plans import warehouse
    from tracklake.session import work_dir

    root = work_dir(spark, "created")
    namespace = f"w{root[-12:]}_"
    warehouse.create_warehouse(spark, root, namespace)
    empty = warehouse.warehouse_objects(spark, namespace).withColumnRenamed("row_count", "initial_rows").checkpoint()
    warehouse.insert_loads(_raw(spark, tables_dir), _ledger(spark, tables_dir), namespace)
    warehouse.create_warehouse(spark, root, namespace)
    key = ["schema_name", "object_name"]
    return empty.join(warehouse.warehouse_objects(spark, namespace).select(*key, "row_count"), key).select(
        *key, "object_type", F.col("column_count").cast("int"), "initial_rows", "row_count"
    )


def commit_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the loads of the raw records in a new warehouse, each whole or not at all."""
    from tracklake.plans import commits
    from tracklake.session import work_dir

    return commits.commit_loads(_raw(spark, tables_dir), work_dir(spark, "committed"))


def load_wide_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide recordings into a warehouse that holds the ledger; return
    the new records as the staging view shows them."""
    from tracklake.plans import wide_load
    from tracklake.session import work_dir
    from tracklake.sources import raw_layer

    root = work_dir(spark, "wide-load")
    raw_layer.append_ledger(_ledger(spark, tables_dir), root)
    records = staging.stg_trajectory_records(wide_load.load_wide_recordings(_wide(spark, tables_dir), root))
    return records.drop("dataset_date", "area", "raw_payload", "loaded_at")


# --- checks before reports change --------------------------------------------


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each file that was loaded again under another run."""
    from tracklake.operators import run_changes

    return run_changes.compare_runs(_raw(spark, tables_dir))


def find_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas and vehicle types written in several ways, with one suggested spelling."""
    from tracklake.operators import spellings

    return spellings.spelling_variants(staging.stg_trajectory_records(_raw(spark, tables_dir)))
