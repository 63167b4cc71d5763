-- The full-load folder and the change folder of every table.
SELECT id AS table_id, name, s3_prefix, snapshot AS table_snapshot, deleted IS NULL AS is_live,
       'incoming/' || snapshot_s3_key AS marker, suffix <> '' AS is_cdc,
       'incoming/' || s3_prefix || suffix || '/' AS folder,
       'incoming__' || name || suffix AS source_table,
       'output/' || s3_prefix || suffix || '.parquet/' AS target
FROM (SELECT *, unnest(['', '__cdc']) AS suffix FROM source_tables)
