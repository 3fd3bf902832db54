-- Every ledger row with the stored records of its load, the match of the two
-- counts and the days between the dataset date and the load day (UTC).
SELECT m.source_file, m.run_identifier, m.dataset_date, m.area, m.row_count, m.loaded_at,
       coalesce(r.n, 0) AS record_rows,
       m.row_count = coalesce(r.n, 0) AS counts_match,
       CAST(m.loaded_at AS DATE) - m.dataset_date AS lateness_days
FROM load_metadata m
LEFT JOIN (SELECT source_file, run_identifier, count(*) AS n
           FROM trajectory_records GROUP BY source_file, run_identifier) r
  ON r.source_file = m.source_file AND r.run_identifier = m.run_identifier
