SELECT *, count(*) AS copies FROM sample_changes GROUP BY ALL
