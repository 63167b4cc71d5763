-- The due loads, added one by one to a batch that closes on reaching 100 MB.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY s3_modified, s3_key, id) AS place FROM due_loads
), walk (place, batch_id, position, bytes) AS (
    SELECT place, 0::BIGINT, 0::BIGINT, s3_size FROM queue WHERE place = 1
    UNION ALL
    SELECT q.place,
           CASE WHEN bytes >= 100000000 THEN batch_id + 1 ELSE batch_id END,
           CASE WHEN bytes >= 100000000 THEN 0 ELSE position + 1 END,
           CASE WHEN bytes >= 100000000 THEN 0 ELSE bytes END + s3_size
    FROM walk w JOIN queue q ON q.place = w.place + 1
)
SELECT * FROM queue JOIN walk USING (place)
