-- Natural keys held by more than one row in the records and the ledger.
SELECT 'trajectory_records' AS table_name, source_file, run_identifier, row_number, count(*) AS copies
FROM trajectory_records GROUP BY source_file, run_identifier, row_number HAVING count(*) > 1
UNION ALL
SELECT 'load_metadata', source_file, run_identifier, CAST(NULL AS INTEGER), count(*)
FROM load_metadata GROUP BY source_file, run_identifier HAVING count(*) > 1
