-- uses: observed_hours
WITH numbered AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY location ORDER BY hour)) AS spell
    FROM observed_hours WHERE rule_suitable = 1
), spells AS (
    SELECT location, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
           sum(is_day)::BIGINT AS daylight_hours, sum(departures)::BIGINT AS departures
    FROM numbered GROUP BY location, spell
)
SELECT s.*, if(n.rule_suitable = 0, 'weather', 'no_data') AS ended_by
FROM spells s LEFT JOIN observed_hours n ON n.location = s.location AND n.hour = last_hour + INTERVAL 1 HOUR
