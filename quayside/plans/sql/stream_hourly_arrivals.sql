SELECT date_trunc('hour', received_at) AS hour_start, table_id, count(*) AS notice_count,
       count(*) FILTER (is_cdc) AS change_notices, count(*) FILTER (is_marker) AS marker_notices,
       max(received_at) AS last_received
FROM notices LEFT JOIN owners USING (s3_key)
WHERE is_put
GROUP BY ALL
