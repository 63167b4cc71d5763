-- The registry after registration.
SELECT t.id, t.name, t.s3_prefix, t.modified, t.snapshot AS old_snapshot,
       count(a.arrival_seq) AS new_markers,
       coalesce(arg_max(a.s3_modified, a.arrival_seq), t.snapshot) AS snapshot
FROM source_tables t LEFT JOIN added_loads a ON a.table_id = t.id AND a.is_marker
GROUP BY t.id, t.name, t.s3_prefix, t.modified, t.snapshot
