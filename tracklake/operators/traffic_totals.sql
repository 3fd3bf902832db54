-- Distinct vehicles, top speed and observation span at four levels, over all records at once.
SELECT CASE GROUPING(dataset_date, area, vehicle_type) WHEN 0 THEN 'type' WHEN 1 THEN 'area' WHEN 3 THEN 'date' ELSE 'all' END AS level,
  dataset_date, area, vehicle_type,
  count(DISTINCT (source_file, track_id)) AS vehicle_count,
  max(observed_speed) AS top_speed, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM {staged_records}
WHERE track_id IS NOT NULL
GROUP BY GROUPING SETS ((dataset_date, area, vehicle_type), (dataset_date, area), (dataset_date), ())
HAVING count(*) > 0
