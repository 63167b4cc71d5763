-- The first notice of each version that the ledger lacks.
SELECT *
FROM arrivals ANTI JOIN load_ledger USING (s3_key, s3_modified)
WHERE s3_modified IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s3_key, s3_modified ORDER BY arrival_seq) = 1
