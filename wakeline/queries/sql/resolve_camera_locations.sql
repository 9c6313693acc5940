SELECT camera_id, c.harbor_id, if(h.harbor_id IS NULL, 'unknown_harbor', 'ok') AS status,
       if(status = 'ok', coalesce(location, name), NULL) AS location,
       if(status = 'ok', coalesce(ship_topic, 'ship-events'), NULL) AS ship_topic,
       if(status = 'ok', coalesce(weather_topic, 'weather-events'), NULL) AS weather_topic
FROM (SELECT * REPLACE (coalesce(nullif(harbor_id, ''), 'hb_main') AS harbor_id) FROM cameras) c
LEFT JOIN harbors h ON h.harbor_id = c.harbor_id
