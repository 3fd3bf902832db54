-- Dashboard report over the vehicle-type mart, newest date then most vehicles first.
SELECT dataset_date, area, run_identifier, vehicle_type, vehicle_count, trajectory_record_count,
       average_track_speed, average_observed_speed
FROM ({vehicle_type_mart}) AS vtm
ORDER BY dataset_date DESC NULLS FIRST, vehicle_count DESC
