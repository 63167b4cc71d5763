WITH keys AS (
    SELECT s3_key, arg_max(s3_size, s3_modified) AS size, sum(s3_size) AS written
    FROM versions GROUP BY s3_key
), placed AS (
    SELECT *, unnest([left(s3_key, n) FOR n IN range(length(s3_key) + 1)
                      IF n = 0 OR s3_key[n] = '/']) AS path
    FROM keys
)
SELECT path, (len(string_split(path, '/')) - 1)::INTEGER AS depth, count(*) AS file_count,
       sum(size)::BIGINT AS current_bytes, count(*) FILTER (size < 1000000) AS small_files,
       sum(written - size)::BIGINT AS overwritten_bytes
FROM placed
GROUP BY path
