SELECT snapshot, sample_id, count(*) AS row_count, count(DISTINCT identifier) AS file_count,
       count(DISTINCT (sample_name, inserted_dtm, updated_dtm)) AS variant_count,
       variant_count > 1 AS conflicting
FROM sample_rows
WHERE sample_id IS NOT NULL
GROUP BY snapshot, sample_id
HAVING row_count > 1
