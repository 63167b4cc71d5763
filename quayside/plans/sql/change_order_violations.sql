WITH steps AS (
    SELECT c.*, lag(seq_number) OVER in_order AS previous_seq,
           coalesce(lag(oper) OVER in_order <> 'D', r.sample_id IS NOT NULL) AS is_present
    FROM changes c LEFT JOIN records r ON r.snapshot = c.snapshot AND r.sample_id = c.sample_id
    WINDOW in_order AS (PARTITION BY c.snapshot, c.sample_id ORDER BY seq_number)
)
SELECT sample_id, seq_number, snapshot, identifier,
       CASE oper WHEN 'I' THEN 'insert_of_present' WHEN 'U' THEN 'update_of_absent'
                 ELSE 'delete_of_absent' END AS violation,
       previous_seq
FROM steps
WHERE is_present = (oper = 'I')
