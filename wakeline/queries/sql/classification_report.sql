-- uses: weather_hourly_labeled
WITH judged AS (
    SELECT rule_suitable AS truth, if(wave_height > 0.6 AND NOT isnan(wave_height), 0, 1) AS guess
    FROM weather_hourly_labeled WHERE rule_suitable IS NOT NULL
), classes AS (
    SELECT class::VARCHAR AS entry,
           coalesce(count(*) FILTER (truth = guess) / nullif(count(*) FILTER (guess = class), 0), 0) AS p,
           coalesce(count(*) FILTER (truth = guess) / nullif(count(*) FILTER (truth = class), 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, count(*) FILTER (truth = class) AS n
    FROM (SELECT *, unnest(list_distinct([truth, guess])) AS class FROM judged) GROUP BY class
), entries AS (
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(n) FROM classes HAVING count(*) > 0
    UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f1 * n) / sum(n), sum(n)
    FROM classes HAVING count(*) > 0
)
SELECT entry, p AS precision, r AS recall, f1, n::BIGINT AS support,
       (SELECT avg((truth = guess)::INT) FROM judged) AS accuracy
FROM entries
