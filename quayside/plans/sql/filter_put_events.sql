SELECT arrival_seq, received_at, s3_key FROM notices WHERE is_put
