-- The weather archive with UTC clock times.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour
FROM weather_readings
