-- Loads whose records have no ledger row.
SELECT source_file, run_identifier, count(*) AS record_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM trajectory_records t
WHERE NOT EXISTS (SELECT 1 FROM load_metadata m
                  WHERE m.source_file = t.source_file AND m.run_identifier = t.run_identifier)
GROUP BY source_file, run_identifier
