SELECT false AS is_cdc, snapshot, identifier, count(*) AS row_count,
       count(DISTINCT r) AS distinct_rows, count(DISTINCT sample_id) AS distinct_ids,
       count(*) - count(sample_id) AS null_ids
FROM sample_rows r GROUP BY snapshot, identifier
UNION ALL
SELECT true, snapshot, identifier, count(*), count(DISTINCT c), count(DISTINCT sample_id),
       count(*) - count(sample_id)
FROM sample_changes c GROUP BY snapshot, identifier
