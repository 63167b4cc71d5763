WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY s3_modified, s3_key, id) AS place
    FROM due_loads
), walk (table_id, place, batch_no, running_bytes) AS (
    SELECT table_id, place, 0::BIGINT, s3_size FROM queue WHERE place = 1
    UNION ALL
    SELECT q.table_id, q.place, if(running_bytes >= 100000000, batch_no + 1, batch_no),
           if(running_bytes >= 100000000, 0, running_bytes) + s3_size
    FROM walk w JOIN queue q ON q.table_id = w.table_id AND q.place = w.place + 1
)
SELECT id AS load_id, table_id, batch_no, running_bytes,
       strftime(snapshot, '%Y%m%d%H%M%S') AS snapshot
FROM queue JOIN walk USING (table_id, place)
