WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY table_id ORDER BY received_at)
                            + INTERVAL 600 SECOND AS starts
    FROM notices JOIN owners USING (s3_key)
    WHERE is_put
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY table_id ORDER BY received_at) AS session
    FROM marked
)
SELECT table_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS notice_count, bool_or(is_marker) AS has_marker
FROM numbered
GROUP BY table_id, session
