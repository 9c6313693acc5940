-- uses: log_fields
WITH registry AS (
    SELECT *, count(*) OVER (PARTITION BY topic) > 1 AS is_shared
    FROM (
        SELECT harbor_id, name, unnest(['ships', 'weather']) AS feed,
               unnest([coalesce(ship_topic, 'ship-events'), coalesce(weather_topic, 'weather-events')]) AS topic
        FROM harbors
    )
), messages AS (
    SELECT texts['location'] AS location, texts['event'] AS event,
           coalesce(nullif(location, ''), if(map_contains(texts, 'stream'), texts['stream'], feed)) AS message_key,
           coalesce(own.topic, main.topic, if(feed = 'ships', 'ship-events', 'weather-events')) AS sent_to
    FROM log_fields
    LEFT JOIN (SELECT feed, topic FROM registry WHERE harbor_id = 'hb_main') main USING (feed)
    LEFT JOIN (SELECT name, feed AS own_feed, arg_min(topic, harbor_id) AS topic FROM registry GROUP BY ALL) own
        ON name = texts['location'] AND own_feed = feed
    WHERE record IS NOT NULL
)
SELECT harbor_id,
       any_value(topic) FILTER (feed = 'ships') AS ship_topic,
       any_value(topic) FILTER (feed = 'weather') AS weather_topic,
       count(sent_to) FILTER (feed = 'ships') AS ship_messages,
       count(sent_to) FILTER (feed = 'weather') AS weather_messages,
       count(sent_to) FILTER (location IS DISTINCT FROM name) AS strays,
       count(*) FILTER (feed = 'ships' AND event = 'enter') AS enters,
       count(*) FILTER (feed = 'ships' AND event = 'exit') AS exits
FROM registry LEFT JOIN messages ON sent_to = topic AND (NOT is_shared OR message_key = name)
GROUP BY harbor_id
