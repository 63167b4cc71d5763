WITH writes AS (
    SELECT DISTINCT table_id, s3_modified FROM versions JOIN owners USING (s3_key)
    WHERE s3_modified < TIMESTAMP '2024-03-01'
), gaps AS (
    SELECT id, coalesce(s3_modified, created) AS silent_from,
           lead(s3_modified) OVER (PARTITION BY id ORDER BY s3_modified) AS next_write
    FROM source_tables LEFT JOIN writes ON table_id = id
    WHERE deleted IS NULL
)
SELECT id AS table_id, silent_from, coalesce(next_write, TIMESTAMP '2024-03-01') AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       next_write IS NULL AS ongoing
FROM gaps
WHERE silent_until > silent_from + INTERVAL 24 HOUR
