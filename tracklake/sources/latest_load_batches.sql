-- Stored records after replaying loads: distinct rows of each (file, run)'s latest batch.
SELECT DISTINCT t.source_file, t.run_identifier, t.dataset_date, t.area, t.row_number, t.raw_payload, t.track_id,
       t.vehicle_type, t.traveled_distance, t.avg_speed, t.loaded_at
FROM trajectory_records t
JOIN (SELECT source_file, run_identifier, max(loaded_at) AS latest FROM trajectory_records GROUP BY 1, 2) l
  ON t.source_file = l.source_file AND t.run_identifier = l.run_identifier AND t.loaded_at = l.latest
