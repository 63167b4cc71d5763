SELECT DISTINCT source_table, target, snapshot, s3_key, identifier, outcome, row_count
FROM open_entries
WHERE outcome <> 'incomplete'
