SELECT * FROM versions ANTI JOIN owners USING (s3_key) WHERE starts_with(s3_key, 'incoming/')
