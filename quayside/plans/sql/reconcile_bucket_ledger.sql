WITH loads AS (
    SELECT s3_key, s3_modified, max(s3_size) AS ledger_size, count(*) AS n
    FROM load_ledger GROUP BY ALL
)
SELECT s3_key, s3_modified,
       CASE WHEN n IS NULL THEN 'not_registered' WHEN s3_size IS NULL THEN 'not_in_bucket'
            ELSE 'size_differs' END AS finding,
       s3_size AS bucket_size, ledger_size, coalesce(n, 0) AS load_count
FROM versions FULL JOIN loads USING (s3_key, s3_modified)
WHERE starts_with(s3_key, 'incoming/') AND s3_size IS DISTINCT FROM ledger_size
