-- uses: observed_hours
WITH settings AS (
    SELECT wave_limit_cm, unnest([8, 10, 12, 14]) AS wind_limit
    FROM (SELECT unnest([40, 60, 80, 100, 120]) AS wave_limit_cm)
), otherwise_fine AS (
    SELECT * FROM observed_hours
    WHERE weather_code IS NOT NULL AND NOT list_has_any(causes, ['visibility', 'precipitation', 'weather_code'])
)
SELECT wave_limit_cm, wind_limit, count(h.hour) AS suitable_hours, coalesce(sum(h.departures), 0)::BIGINT AS departures,
       coalesce(sum(h.departures), 0) / (SELECT nullif(sum(departures), 0) FROM observed_hours) AS departure_share
FROM settings LEFT JOIN otherwise_fine h
  ON coalesce(isnan(wave_height) OR wave_height <= wave_limit_cm / 100, true)
 AND coalesce(isnan(wind_speed_10m) OR wind_speed_10m <= wind_limit, true)
 AND coalesce(isnan(wind_gusts_10m) OR wind_gusts_10m <= 1.5 * wind_limit, true)
GROUP BY wave_limit_cm, wind_limit
