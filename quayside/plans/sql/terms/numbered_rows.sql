-- The change rows that have a place in the source's log.
SELECT *, try_cast(seq AS BIGINT) AS seq_number
FROM sample_changes
WHERE regexp_full_match(seq, '[0-9]{1,18}')
