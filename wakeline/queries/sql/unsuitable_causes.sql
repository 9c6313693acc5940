-- uses: observed_hours
SELECT location, cause, count(*) AS hours, count(*) FILTER (len(causes) = 1) AS sole_hours,
       sum(departures)::BIGINT AS departures
FROM (SELECT *, unnest(causes) AS cause FROM observed_hours) GROUP BY location, cause
