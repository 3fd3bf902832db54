-- The ledger without a surrogate id.
SELECT source_file, run_identifier, dataset_date, area, row_count, loaded_at FROM load_metadata
