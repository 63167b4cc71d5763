SELECT snapshot, identifier, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after
FROM (
    SELECT snapshot, identifier, true AS is_old FROM sample_changes
    UNION ALL
    SELECT (SELECT max(snapshot) FROM sample_changes), identifier, false FROM sample_change_lines
    QUALIFY bool_and(is_good) OVER (PARTITION BY s3_key)
)
GROUP BY snapshot, identifier
