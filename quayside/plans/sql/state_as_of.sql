WITH in_force AS (
    SELECT max(snapshot) FROM sample_rows WHERE snapshot <= '20240201120000'
), steps AS (
    SELECT * FROM records WHERE snapshot = (FROM in_force)
    UNION ALL BY NAME
    SELECT * FROM changes
    WHERE snapshot >= (FROM in_force) AND changed_at <= TIMESTAMP '2024-02-01 12:00:00'
)
SELECT sample_id, sample_name, inserted_dtm, updated_dtm, (FROM in_force) AS snapshot,
       seq_number AS last_seq
FROM steps
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY seq_number DESC NULLS LAST) = 1
    AND oper IS DISTINCT FROM 'D'
