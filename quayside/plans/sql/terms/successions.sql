-- Each snapshot but the last, with the one after it.
SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS next_snapshot
FROM (SELECT DISTINCT snapshot FROM sample_rows)
QUALIFY next_snapshot IS NOT NULL
