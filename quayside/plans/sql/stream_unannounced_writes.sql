SELECT * FROM versions v
WHERE starts_with(s3_key, 'incoming/') AND NOT EXISTS (
    SELECT 1 FROM notices n
    WHERE is_put AND n.s3_key = v.s3_key
      AND received_at BETWEEN s3_modified AND s3_modified + INTERVAL 15 MINUTE
)
