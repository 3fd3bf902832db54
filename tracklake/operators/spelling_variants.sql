-- Areas and vehicle types written in several ways, with the commonest way of each.
WITH spellings AS (
  SELECT column_name, spelling, count(*) AS record_count,
         lower(strip_accents(regexp_replace(spelling, '^\s+|\s+$', '', 'g'))) AS name
  FROM (SELECT 'area' AS column_name, area AS spelling FROM trajectory_records
        UNION ALL SELECT 'vehicle_type', nullif(vehicle_type, '') FROM trajectory_records)
  WHERE spelling IS NOT NULL GROUP BY column_name, spelling)
SELECT column_name, spelling, record_count,
       first_value(spelling) OVER (PARTITION BY column_name, name ORDER BY record_count DESC, spelling) AS suggested
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, name) > 1
