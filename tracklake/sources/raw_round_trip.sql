-- The raw records, every row and column as stored.
SELECT source_file, run_identifier, dataset_date, area, row_number, raw_payload, track_id, vehicle_type,
       traveled_distance, avg_speed, loaded_at
FROM trajectory_records
