-- One row per write of an object.
SELECT s3_key, s3_modified, coalesce(max(s3_size), 0) AS s3_size
FROM object_versions
GROUP BY s3_key, s3_modified
