-- Ledger rows for loads with records but no ledger row, from each load's latest batch.
WITH latest AS (
  SELECT source_file, run_identifier, max(loaded_at) AS loaded_at FROM trajectory_records GROUP BY 1, 2
)
SELECT t.source_file, t.run_identifier, max(t.dataset_date) AS dataset_date, max(t.area) AS area,
       CAST(count(DISTINCT t.row_number) AS INTEGER) AS row_count, max(t.loaded_at) AS loaded_at
FROM trajectory_records t
JOIN latest l ON t.source_file = l.source_file AND t.run_identifier = l.run_identifier AND t.loaded_at = l.loaded_at
WHERE NOT EXISTS (SELECT 1 FROM load_metadata m
                  WHERE m.source_file = t.source_file AND m.run_identifier = t.run_identifier)
GROUP BY t.source_file, t.run_identifier
