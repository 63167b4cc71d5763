WITH replayed AS (
    SELECT snapshot, sample_id, if(oper = 'D', NULL, content) AS content,
           count(seq_number) OVER (PARTITION BY snapshot, sample_id) AS applied
    FROM (SELECT * FROM records UNION ALL BY NAME SELECT * FROM changes)
    QUALIFY row_number() OVER (PARTITION BY snapshot, sample_id
                               ORDER BY seq_number DESC NULLS LAST) = 1
), later AS (
    SELECT s.snapshot, sample_id, content
    FROM records r JOIN successions s ON r.snapshot = next_snapshot
)
SELECT snapshot, sample_id, next_snapshot,
       CASE WHEN l.content IS NULL THEN 'only_in_replay' WHEN r.content IS NULL THEN 'only_in_next'
            ELSE 'values_differ' END AS finding,
       coalesce(applied, 0) AS change_count
FROM replayed r FULL JOIN later l USING (snapshot, sample_id) JOIN successions USING (snapshot)
WHERE r.content IS DISTINCT FROM l.content
