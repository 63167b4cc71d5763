WITH files AS (
    SELECT snapshot, identifier, row_number() OVER in_order AS place,
           max(max(seq_number)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS earlier_max
    FROM numbered_rows
    GROUP BY snapshot, identifier
    WINDOW in_order AS (ORDER BY snapshot, identifier)
), placed AS (
    SELECT *, min(place) OVER (PARTITION BY seq_number) AS first_place
    FROM numbered_rows JOIN files USING (snapshot, identifier)
)
SELECT snapshot, identifier, count(*) AS row_count, min(seq_number) AS min_seq,
       max(seq_number) AS max_seq, earlier_max,
       count(*) FILTER (seq_number <= earlier_max) AS late_rows,
       count(*) FILTER (first_place < place) AS resent_rows
FROM placed
GROUP BY ALL
