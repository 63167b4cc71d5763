WITH erased AS (
    SELECT sample_id AS erased_id
    FROM (SELECT * FROM changes
          QUALIFY seq_number = max(seq_number) OVER (PARTITION BY sample_id)) c
    WHERE oper = 'D' AND NOT EXISTS (
        SELECT 1 FROM sample_rows r WHERE r.sample_id = c.sample_id AND r.snapshot > c.snapshot)
), stored AS (
    SELECT false AS is_cdc, snapshot, identifier, sample_id FROM sample_rows
    UNION ALL SELECT true, snapshot, identifier, sample_id FROM sample_changes
)
SELECT is_cdc, snapshot, identifier, count(DISTINCT erased_id) AS erased_ids,
       count(*) AS rows_before, count(*) FILTER (erased_id IS NULL) AS rows_after
FROM stored LEFT JOIN erased ON sample_id = erased_id
GROUP BY ALL
