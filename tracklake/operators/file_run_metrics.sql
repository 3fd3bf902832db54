-- Per file, run, date and area measures of the staged records.
WITH stg AS (
SELECT
  source_file, run_identifier, dataset_date, area, row_number, raw_payload,
  NULLIF(track_id, '') AS track_id,
  NULLIF(vehicle_type, '') AS vehicle_type,
  traveled_distance, avg_speed,
  CAST(NULLIF(raw_payload->>'lat', '') AS DECIMAL(24,9)) AS latitude,
  CAST(NULLIF(raw_payload->>'lon', '') AS DECIMAL(24,9)) AS longitude,
  CAST(NULLIF(raw_payload->>'speed', '') AS DECIMAL(24,9)) AS observed_speed,
  CAST(NULLIF(raw_payload->>'lon_acc', '') AS DECIMAL(24,9)) AS longitude_accuracy,
  CAST(NULLIF(raw_payload->>'lat_acc', '') AS DECIMAL(24,9)) AS latitude_accuracy,
  CAST(regexp_extract(NULLIF(raw_payload->>'time', ''), '^\s*(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
       coalesce(NULLIF(regexp_extract(raw_payload->>'time', '^\s*\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1), ''), '00:00:00')
       AS TIMESTAMP) AS observed_at,
  loaded_at
FROM trajectory_records
)
SELECT source_file, run_identifier, dataset_date, area,
    count(*)::BIGINT AS trajectory_record_count,
    count(DISTINCT track_id)::BIGINT AS vehicle_count,
    CAST(sum(avg_speed) AS DOUBLE) / NULLIF(count(avg_speed), 0) AS average_track_speed,
    CAST(sum(observed_speed) AS DOUBLE) / NULLIF(count(observed_speed), 0) AS average_observed_speed,
    min(observed_at) AS first_observed_at,
    max(observed_at) AS last_observed_at,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM stg
GROUP BY source_file, run_identifier, dataset_date, area
