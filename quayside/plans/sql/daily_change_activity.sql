WITH dated AS (
    SELECT *, changed_at::DATE AS day, count(*) OVER (PARTITION BY day, sample_id) AS traffic
    FROM changes WHERE changed_at IS NOT NULL
), days AS (
    SELECT day, count(*) FILTER (oper = 'I') AS inserts, count(*) FILTER (oper = 'U') AS updates,
           count(*) FILTER (oper = 'D') AS deletes, count(DISTINCT sample_id) AS changed_ids,
           first(sample_id ORDER BY traffic DESC, sample_id) AS busiest_id
    FROM dated GROUP BY day
)
SELECT *, (sum(inserts - deletes) OVER (ORDER BY day))::BIGINT AS net_growth FROM days
