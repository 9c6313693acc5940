-- uses: observed_hours
SELECT location, count(*) AS hours, count(*) FILTER (rule_suitable = 1) AS suitable_hours,
       count(*) FILTER (rule_suitable = 0) AS unsuitable_hours, count(DISTINCT rule_suitable) AS labels,
       avg(departures) FILTER (rule_suitable = 1) AS suitable_rate,
       avg(departures) FILTER (rule_suitable = 0) AS unsuitable_rate,
       suitable_rate / nullif(unsuitable_rate, 0) AS lift
FROM observed_hours GROUP BY location
