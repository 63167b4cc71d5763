WITH parsed AS (
    SELECT *, try_strptime(inserted_dtm, '%Y-%m-%d %H:%M:%S') AS inserted,
           try_strptime(updated_dtm, '%Y-%m-%d %H:%M:%S') AS updated
    FROM sample_rows
)
SELECT sample_id, sample_name,
       if(strftime(inserted, '%Y-%m-%d %H:%M:%S') = inserted_dtm, inserted, NULL) AS inserted_at,
       if(strftime(updated, '%Y-%m-%d %H:%M:%S') = updated_dtm, updated, NULL) AS updated_at,
       snapshot, identifier,
       CASE WHEN sample_id IS NULL THEN 'no_id'
            WHEN inserted_dtm IS NOT NULL AND inserted_at IS NULL THEN 'bad_inserted'
            WHEN updated_dtm IS NOT NULL AND updated_at IS NULL THEN 'bad_updated'
            WHEN updated_at < inserted_at THEN 'updated_before_inserted' END AS problem
FROM parsed
