-- Distance travelled per date, area, run and vehicle type; each vehicle counts once, with its greatest distance.
WITH vehicles AS (
  SELECT dataset_date, area, run_identifier, vehicle_type, source_file, track_id,
    max(CASE WHEN track_id IS NOT NULL THEN traveled_distance END) AS distance
  FROM {staged_records}
  GROUP BY ALL
)
SELECT dataset_date, area, run_identifier, vehicle_type, count(distance) AS vehicle_count, sum(distance) AS distance_traveled
FROM vehicles
GROUP BY dataset_date, area, run_identifier, vehicle_type
