-- Vehicles and mean speed per area, run and quarter of an hour.
SELECT area, run_identifier, time_bucket(INTERVAL '15 minutes', observed_at) AS interval_start,
  count(DISTINCT CASE WHEN track_id IS NOT NULL THEN (source_file, track_id) END) AS vehicle_count,
  CAST(sum(observed_speed) AS DOUBLE) / NULLIF(count(observed_speed), 0) AS average_observed_speed
FROM {staged_records}
WHERE observed_at IS NOT NULL
GROUP BY area, run_identifier, interval_start
