SELECT coalesce(t.id, table_id) AS table_id, name,
       count(*) FILTER (status = 'ready') AS ready_loads,
       count(*) FILTER (status = 'ingesting') AS ingesting_loads,
       count(*) FILTER (status = 'ingested') AS ingested_loads,
       count(*) FILTER (status = 'ingesting_error') AS error_loads,
       count(status) - ready_loads - ingesting_loads - ingested_loads - error_loads AS other_loads,
       coalesce(sum(s3_size) FILTER (status = 'ready'), 0)::BIGINT AS ready_bytes,
       min(s3_modified) FILTER (status = 'ready') AS oldest_ready,
       max(s3_modified) FILTER (status = 'ingested') AS newest_ingested
FROM source_tables t FULL JOIN load_ledger ON table_id = t.id
GROUP BY 1, 2
