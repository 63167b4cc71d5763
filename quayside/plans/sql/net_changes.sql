WITH ends AS (
    SELECT *, count(*) OVER in_order AS change_count, min(seq_number) OVER in_order AS first_seq,
           first(oper) OVER in_order <> 'I' AS existed, oper <> 'D' AS remains
    FROM changes
    WINDOW in_order AS (PARTITION BY snapshot, sample_id ORDER BY seq_number)
    QUALIFY lead(seq_number) OVER in_order IS NULL
)
SELECT snapshot, sample_id, if(remains, if(existed, 'U', 'I'), 'D') AS net_oper,
       change_count, first_seq, seq_number AS last_seq,
       if(remains, sample_name, NULL) AS sample_name,
       if(remains, inserted_dtm, NULL) AS inserted_dtm,
       if(remains, updated_dtm, NULL) AS updated_dtm
FROM ends
WHERE existed OR remains
