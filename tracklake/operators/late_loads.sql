-- Loads per area and how many arrived more than one day after their dataset date.
SELECT area, count(*) AS loads, count(lateness_days) AS dated_loads,
       count(*) FILTER (WHERE lateness_days > 1) AS late_loads,
       max(lateness_days) AS max_lateness_days
FROM {load_history} h
GROUP BY area
ORDER BY area NULLS FIRST
