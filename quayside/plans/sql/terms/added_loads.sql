-- The loads that registration adds, each with its table's snapshot just after it.
SELECT *,
       coalesce(last_value(CASE WHEN is_marker THEN s3_modified END IGNORE NULLS)
                OVER (PARTITION BY table_id ORDER BY arrival_seq), table_snapshot) AS snapshot
FROM fresh_arrivals JOIN owners USING (s3_key)
