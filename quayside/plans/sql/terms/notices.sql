-- Every event with the key that it names, and whether it reports an incoming file.
SELECT arrival_seq, received_at, receipt_handle,
       CASE WHEN json_type(doc, '$.detail.requestParameters.key') = 'VARCHAR'
            THEN doc ->> '$.detail.requestParameters.key' END AS s3_key,
       coalesce((doc ->> '$.source') = 'aws.s3'
                AND (doc ->> '$.detail.eventName') = 'PutObject'
                AND starts_with(s3_key, 'incoming/'), false) AS is_put
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM arrival_events)
