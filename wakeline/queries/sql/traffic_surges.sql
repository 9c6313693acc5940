-- uses: rolling_traffic
SELECT location, hour, enters + exits AS crossings, median((enters + exits)::DOUBLE) OVER w AS baseline,
       count(*) OVER w AS baseline_days
FROM rolling_traffic WINDOW w AS (PARTITION BY location, hour(hour))
QUALIFY enters + exits >= 5 AND enters + exits > 2 * baseline
