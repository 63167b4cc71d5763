WITH accepted AS (
    SELECT string_split(s3_key, '/')[-1] AS identifier FROM file_lines
    WHERE starts_with(s3_key, 'incoming/vendor/SAMPLE/')
    EXCEPT SELECT identifier FROM sample_load_lines WHERE NOT is_good
), replaced AS (
    SELECT (SELECT max(snapshot) FROM sample_rows) AS snapshot, identifier FROM accepted
)
SELECT * FROM sample_rows ANTI JOIN replaced USING (snapshot, identifier)
UNION ALL
SELECT sample_id, sample_name, inserted_dtm, updated_dtm, snapshot, identifier
FROM sample_load_lines JOIN replaced USING (identifier)
