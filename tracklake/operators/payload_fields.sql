-- The ten standard payload fields of every raw record as text.
SELECT source_file, run_identifier, row_number,
       raw_payload->>'track_id' AS track_id, raw_payload->>'type' AS type,
       raw_payload->>'traveled_d' AS traveled_d, raw_payload->>'avg_speed' AS avg_speed,
       raw_payload->>'lat' AS lat, raw_payload->>'lon' AS lon, raw_payload->>'speed' AS speed,
       raw_payload->>'lon_acc' AS lon_acc, raw_payload->>'lat_acc' AS lat_acc, raw_payload->>'time' AS time
FROM trajectory_records
