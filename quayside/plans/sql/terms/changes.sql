-- Each change once, as first delivered, with its time if that is valid.
SELECT *, (sample_name, inserted_dtm, updated_dtm) AS content,
       CASE WHEN strftime(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = "timestamp" THEN try_cast("timestamp" AS TIMESTAMP) END AS changed_at
FROM numbered_rows
WHERE sample_id IS NOT NULL AND oper IN ('I', 'U', 'D')
QUALIFY row_number() OVER (
    PARTITION BY sample_id, seq_number
    ORDER BY snapshot, identifier, oper, "timestamp" NULLS FIRST,
             sample_name NULLS FIRST, inserted_dtm NULLS FIRST, updated_dtm NULLS FIRST
) = 1
