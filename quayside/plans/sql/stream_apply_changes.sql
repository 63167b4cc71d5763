SELECT sample_id, seq_number AS last_seq, oper = 'D' AS is_deleted,
       if(is_deleted, NULL, sample_name) AS sample_name,
       if(is_deleted, NULL, inserted_dtm) AS inserted_dtm,
       if(is_deleted, NULL, updated_dtm) AS updated_dtm
FROM changes
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY seq_number DESC) = 1
