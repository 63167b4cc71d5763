WITH contents AS (
    SELECT s3_key, list(line ORDER BY line_no) AS content
    FROM split_lines WHERE NOT is_header GROUP BY s3_key
)
SELECT s3_key, min(s3_key) OVER same AS first_key, count(*) OVER same AS copies,
       len(content) AS line_count
FROM contents
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
