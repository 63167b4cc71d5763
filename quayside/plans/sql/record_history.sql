WITH turns AS (
    SELECT * FROM changes
    WINDOW in_order AS (PARTITION BY sample_id ORDER BY seq_number)
    QUALIFY oper = 'D' OR lag(oper, 1, 'D') OVER in_order = 'D'
        OR content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT sample_id, seq_number AS from_seq, lead(seq_number) OVER in_order AS to_seq,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       sample_name, inserted_dtm, updated_dtm, to_seq IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY sample_id ORDER BY seq_number)
QUALIFY oper <> 'D'
