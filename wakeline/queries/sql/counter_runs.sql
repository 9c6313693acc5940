-- uses: ships
WITH records AS (
    SELECT DISTINCT location, ts, event, track_id, enter_total, exit_total FROM ships
    WHERE location IS NOT NULL AND ts IS NOT NULL AND enter_total IS NOT NULL AND exit_total IS NOT NULL
), flagged AS (
    SELECT *, row_number() OVER w AS place,
           coalesce(enter_total < lag(enter_total) OVER w OR exit_total < lag(exit_total) OVER w, true) AS starts
    FROM records WINDOW w AS (PARTITION BY location ORDER BY ts, enter_total, exit_total)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY location ORDER BY place))::BIGINT AS run_no FROM flagged
)
SELECT location, run_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       max(enter_total) AS enter_total, max(exit_total) AS exit_total,
       max(enter_total)::BIGINT - max(exit_total) AS occupancy,
       max(enter_total)::BIGINT + max(exit_total) - count(*) AS unseen
FROM numbered GROUP BY location, run_no
