-- Each request's configured date text as a date; NULL, '' and 'None' are no date.
SELECT request_id,
       CASE WHEN dataset_date IS NULL OR dataset_date IN ('', 'None') THEN NULL
            ELSE CAST(dataset_date AS DATE) END AS dataset_date
FROM load_requests
