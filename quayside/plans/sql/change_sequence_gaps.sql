SELECT seq_number + 1 AS gap_from, lead(seq_number) OVER in_order - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing_count, min(identifier) AS file_before,
       lead(min(identifier)) OVER in_order AS file_after
FROM numbered_rows
GROUP BY seq_number
WINDOW in_order AS (ORDER BY seq_number)
QUALIFY missing_count > 0
