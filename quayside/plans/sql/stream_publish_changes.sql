SELECT identifier, count(*) AS row_count, count(*) FILTER (oper = 'D') AS delete_count,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM sample_change_lines
WHERE is_good
GROUP BY identifier
