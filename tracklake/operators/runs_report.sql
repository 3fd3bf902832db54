-- Dashboard report over the run mart, newest date first (NULL dates first).
SELECT dataset_date, area, run_identifier, source_file, trajectory_record_count, metadata_row_count,
       vehicle_count, average_track_speed, average_observed_speed, first_observed_at, last_observed_at
FROM ({run_mart}) AS fct
ORDER BY dataset_date DESC NULLS FIRST, run_identifier DESC
