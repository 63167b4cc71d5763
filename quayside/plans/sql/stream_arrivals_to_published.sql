WITH published AS (
    SELECT DISTINCT target, strftime(snapshot, '%Y%m%d%H%M%S') AS snapshot, s3_key, data_lines
    FROM added_loads JOIN file_verdicts USING (s3_key, source_table)
    WHERE bad_lines = 0
)
SELECT target, snapshot, string_split(s3_key, '/')[-1] AS identifier,
       sum(data_lines)::BIGINT AS row_count
FROM published
GROUP BY ALL
