SELECT table_id, is_cdc, string_split(s3_key, '/')[-1] AS identifier,
       count(DISTINCT s3_key) AS key_count, count(*) AS load_count,
       count(*) FILTER (status = 'ready') AS ready_loads,
       min(s3_key) AS first_key, max(s3_key) AS last_key
FROM load_ledger
GROUP BY ALL
HAVING key_count > 1
