WITH published AS (
    SELECT load_id AS id, min(stopped_at) AS stopped_at FROM entries
    WHERE run_state = 'SUCCEEDED' GROUP BY load_id
), delays AS (
    SELECT table_id, s3_modified::DATE AS day,
           count(*) AS load_count, count(stopped_at) AS published_count,
           list_sort(list(epoch_us(created) - epoch_us(s3_modified))) AS register,
           list_sort(list(epoch_us(stopped_at) - epoch_us(s3_modified))
                     FILTER (stopped_at IS NOT NULL)) AS publish
    FROM load_ledger LEFT JOIN published USING (id)
    GROUP BY 1, 2
)
SELECT table_id, day, load_count, published_count,
       register[(50 * load_count + 99) // 100] AS register_p50_us,
       register[(95 * load_count + 99) // 100] AS register_p95_us,
       publish[(50 * published_count + 99) // 100] AS publish_p50_us,
       publish[(95 * published_count + 99) // 100] AS publish_p95_us
FROM delays
