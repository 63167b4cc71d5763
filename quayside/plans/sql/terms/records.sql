-- The row that stands for each id in each full load.
SELECT * EXCLUDE (identifier), (sample_name, inserted_dtm, updated_dtm) AS content
FROM sample_rows
WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot, sample_id
    ORDER BY updated_dtm DESC NULLS LAST, sample_name DESC NULLS LAST, inserted_dtm DESC NULLS LAST
) = 1
