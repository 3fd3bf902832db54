-- Files of each load request: directly in its folder, base name matching its glob, in name order.
WITH files AS (
  SELECT source_path, regexp_extract(source_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(source_path, '([^/]*)$', 1) AS source_file
  FROM landing_files
), matched AS (
  SELECT r.request_id, f.source_path, f.source_file,
         CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY f.source_file, f.source_path) AS INTEGER) AS position
  FROM load_requests r JOIN files f ON f.folder = rtrim(r.data_path, '/')
  WHERE f.source_file GLOB r.file_pattern
)
SELECT * FROM matched
UNION ALL
SELECT request_id, NULL, NULL, 0 FROM load_requests r
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.request_id = r.request_id)
