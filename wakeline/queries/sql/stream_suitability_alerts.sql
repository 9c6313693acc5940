-- uses: labelled_readings
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT seq, location, ts, rule_suitable FROM labelled_readings)
    WHERE location IS NOT NULL AND ts IS NOT NULL AND rule_suitable IS NOT NULL
    WINDOW earlier AS (PARTITION BY location ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts > max(ts) OVER earlier, true)
), beginnings AS (
    SELECT * FROM accepted
    QUALIFY rule_suitable IS DISTINCT FROM lag(rule_suitable) OVER (PARTITION BY location ORDER BY seq)
)
SELECT *, lag(ts) OVER (PARTITION BY location ORDER BY seq) AS previous_since FROM beginnings
QUALIFY previous_since IS NOT NULL
