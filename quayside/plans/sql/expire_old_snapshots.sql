WITH stored AS (
    SELECT false AS is_cdc, snapshot, identifier FROM sample_rows
    UNION ALL SELECT true, snapshot, identifier FROM sample_changes
), judged AS (
    SELECT *, coalesce(snapshot < (SELECT max(snapshot) FROM successions), false) AS expired
    FROM stored
)
SELECT is_cdc, snapshot, identifier, expired, count(*) AS rows_before,
       count(*) FILTER (NOT expired) AS rows_after
FROM judged
GROUP BY ALL
