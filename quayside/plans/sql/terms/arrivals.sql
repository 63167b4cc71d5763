-- Every put notice with its key's latest version at the time of receipt, if there is one.
SELECT n.arrival_seq, n.received_at, n.s3_key, v.s3_modified, v.s3_size
FROM (SELECT * FROM notices WHERE is_put) n
ASOF LEFT JOIN versions v ON v.s3_key = n.s3_key AND n.received_at >= v.s3_modified
