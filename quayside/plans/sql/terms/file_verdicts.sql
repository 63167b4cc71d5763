-- The data lines and bad lines of each file that has any, per schema.
SELECT s3_key, source_table, count(*) AS data_lines, count(reason) AS bad_lines
FROM checked_lines
GROUP BY s3_key, source_table
