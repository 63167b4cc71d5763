-- Every header and data line with its fields, which are null if its quoting is broken.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY s3_key) AS is_header FROM file_lines
), cut AS (
    SELECT *, ',' || if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS led,
           regexp_extract_all(led, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw
    FROM marked
    WHERE is_header OR trim(line, ' ') <> ''
)
SELECT s3_key, line_no, line, is_header,
       CASE WHEN ',' || array_to_string(raw, ',') = led THEN
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN raw]
       END AS fields,
       [f IS NOT NULL AND NOT (regexp_full_match(f, '[+-]?[0-9]+')
                               AND try_cast(f AS INTEGER) IS NOT NULL) FOR f IN fields] AS not_int
FROM cut
