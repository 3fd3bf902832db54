-- Observation span and total records per date, area and run, rolled up from the run mart.
SELECT dataset_date, area, run_identifier,
       min(first_observed_at) AS first_observed_at,
       max(last_observed_at) AS last_observed_at,
       sum(trajectory_record_count)::BIGINT AS trajectory_record_count
FROM ({run_mart}) AS fct
GROUP BY dataset_date, area, run_identifier
ORDER BY dataset_date DESC NULLS FIRST, run_identifier DESC
