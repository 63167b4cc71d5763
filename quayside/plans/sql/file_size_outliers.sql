WITH medians AS (
    SELECT table_id, is_cdc, list(s3_size ORDER BY s3_size)[(count(*) + 1) // 2] AS median_size
    FROM load_ledger GROUP BY table_id, is_cdc HAVING count(*) >= 10
)
SELECT id, table_id, is_cdc, s3_size, median_size,
       CASE WHEN s3_size > 10 * median_size::HUGEINT THEN 'large'
            WHEN 10 * s3_size::HUGEINT < median_size THEN 'small' END AS direction
FROM load_ledger JOIN medians USING (table_id, is_cdc)
WHERE direction IS NOT NULL
