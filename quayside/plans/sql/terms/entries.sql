-- One row per entry of every readable envelope.
WITH opened AS (
    SELECT *, CASE WHEN json_valid(envelope) THEN envelope END AS doc,
           doc ->> '$.env' AS env_text, doc ->> '$.input' AS input_text
    FROM job_runs
), listed AS (
    SELECT *, CASE WHEN json_valid(env_text) THEN env_text END AS env,
           json_extract(CASE WHEN json_valid(input_text) THEN input_text END, '$.tables[*]') AS list
    FROM opened
)
SELECT run_id, started_at, stopped_at, run_state, position,
       env ->> '$.GLUE_DATABASE_NAME' AS database_name, env ->> '$.S3_BUCKET' AS bucket,
       entry ->> '$.s3_prefix' AS s3_prefix, entry ->> '$.snapshot' AS snapshot,
       try_cast(entry ->> '$.load_id' AS BIGINT) AS load_id, entry ->> '$.load_s3_key' AS s3_key,
       coalesce(try_cast(entry ->> '$.load_size' AS BIGINT), 0) AS load_size,
       coalesce(try_cast(entry ->> '$.load_is_cdc' AS BOOLEAN), false) AS is_cdc,
       'incoming__' || (entry ->> '$.name') || if(is_cdc, '__cdc', '') AS source_table,
       'output/' || s3_prefix || if(is_cdc, '__cdc', '') || '.parquet/' AS target,
       string_split(s3_key, '/')[-1] AS identifier
FROM (SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS position FROM listed)
