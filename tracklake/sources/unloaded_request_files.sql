-- Requested files whose (base name, run) is not in the ledger.
WITH files AS (
  SELECT source_path, regexp_extract(source_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(source_path, '([^/]*)$', 1) AS source_file
  FROM landing_files
)
SELECT r.request_id, f.source_path, f.source_file
FROM load_requests r JOIN files f ON f.folder = rtrim(r.data_path, '/')
WHERE f.source_file GLOB r.file_pattern
  AND NOT EXISTS (SELECT 1 FROM load_metadata m
                  WHERE m.source_file = f.source_file AND m.run_identifier = r.run_identifier)
