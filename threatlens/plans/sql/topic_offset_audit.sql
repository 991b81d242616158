WITH offsets AS (
    SELECT partition_no, offset_no, count(*) AS n_rows,
           coalesce(offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1, 0) AS gap
    FROM log_messages GROUP BY partition_no, offset_no
)
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS n_messages, sum(n_rows - 1)::BIGINT AS n_repeated,
       count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap
FROM offsets GROUP BY ALL
