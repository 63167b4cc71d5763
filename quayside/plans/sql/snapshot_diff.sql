WITH earlier AS (
    SELECT * FROM records JOIN successions USING (snapshot)
), later AS (
    SELECT s.*, r.* EXCLUDE (snapshot)
    FROM records r JOIN successions s ON r.snapshot = next_snapshot
)
SELECT next_snapshot AS snapshot, sample_id, coalesce(e.snapshot, l.snapshot) AS previous_snapshot,
       CASE WHEN e.sample_id IS NULL THEN 'I' WHEN l.sample_id IS NULL THEN 'D'
            ELSE 'U' END AS oper,
       if(oper = 'D', e.sample_name, l.sample_name) AS sample_name,
       if(oper = 'D', e.inserted_dtm, l.inserted_dtm) AS inserted_dtm,
       if(oper = 'D', e.updated_dtm, l.updated_dtm) AS updated_dtm
FROM earlier e FULL JOIN later l USING (next_snapshot, sample_id)
WHERE e.content IS DISTINCT FROM l.content
