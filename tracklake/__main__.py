"""``python -m tracklake``: load a folder of trajectory files into the warehouse and check it.

Every setting can be given as an argument or in the environment.  The result of
each file is printed as a line of JSON.  The exit status is 1 if a file fails, if
none matches, or if a quality rule fails; the rule's rows are then stored.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys

from tracklake.operators.quality import QualityGateError
from tracklake.plans import load, warehouse
from tracklake.session import build_session

# Option, environment variable, default and meaning.
SETTINGS = [
    ("--warehouse", "WAREHOUSE_PATH", None, "folder of the warehouse, shared by all executors"),
    ("--data-path", "TRAJECTORY_DATA_PATH", "data", "folder that holds the files"),
    ("--file-pattern", "TRAJECTORY_FILE_PATTERN", "*.csv", "glob on their base names"),
    ("--delimiter", "TRAJECTORY_DELIMITER", ";", "field delimiter"),
    ("--dataset-date", "DATASET_DATE", None, "day of the observations, YYYY-MM-DD"),
    ("--area", "DATASET_AREA", None, "area of the observations"),
    ("--run-id", "RUN_IDENTIFIER", "manual", "run under which a file is loaded once"),
]

_REQUEST = (
    "request_id bigint, data_path string, file_pattern string, dataset_date string, area string, "
    "run_identifier string, delimiter string, requested_at timestamp"
)


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser("python -m tracklake", description="Load trajectory files and check the warehouse.")
    for option, variable, default, meaning in SETTINGS:
        parser.add_argument(option, default=os.environ.get(variable, default), help=f"{meaning} ({variable})")
    given = parser.parse_args(arguments)
    if not given.warehouse:
        parser.error("--warehouse or WAREHOUSE_PATH is required")

    spark = build_session()
    now = dt.datetime.now(dt.timezone.utc)
    row = (1, "", given.file_pattern, given.dataset_date, given.area, given.run_id, given.delimiter, now)
    _, files = load.load_trajectory_files(spark, given.data_path, given.warehouse, spark.createDataFrame([row], _REQUEST))
    loaded = True
    for file in files.orderBy("source_file").toLocalIterator():
        loaded = loaded and file.status in ("loaded", "skipped")
        print(json.dumps({"file": file.source_file, "status": file.status, "rows": file.row_count}))
    if not loaded:
        return 1
    warehouse.publish_views(spark, given.warehouse)
    try:
        warehouse.check_warehouse(spark, given.warehouse, f"{given.warehouse.rstrip('/')}/audit/failures")
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
