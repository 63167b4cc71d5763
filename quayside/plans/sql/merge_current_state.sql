WITH steps AS (
    SELECT * FROM records WHERE snapshot = (SELECT max(snapshot) FROM sample_rows)
    UNION ALL BY NAME
    SELECT * FROM changes WHERE snapshot >= (SELECT max(snapshot) FROM sample_rows)
)
SELECT sample_id, sample_name, inserted_dtm, updated_dtm, seq_number AS last_seq
FROM steps
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY seq_number DESC NULLS LAST) = 1
    AND oper IS DISTINCT FROM 'D'
