WITH judged AS (
    SELECT *, min(CASE WHEN status < 400 AND json_valid(body) THEN if(json_type(body) = 'OBJECT', attempt, NULL) END)
              OVER (PARTITION BY harbor_id, polled_at, endpoint) AS accepted
    FROM weather_responses
), polls AS (
    SELECT harbor_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
           harbor_id IN (SELECT harbor_id FROM harbors) AS known,
           count(*) FILTER (endpoint = 'forecast' AND attempt <= coalesce(accepted, 3)) AS forecast_used,
           count(*) FILTER (endpoint = 'marine' AND attempt <= coalesce(accepted, 3)) AS marine_used,
           max(body) FILTER (endpoint = 'forecast' AND attempt = accepted) AS forecast,
           max(body) FILTER (endpoint = 'marine' AND attempt = accepted) AS marine
    FROM judged GROUP BY harbor_id, judged.polled_at
), outcomes AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_harbor'
                   WHEN forecast IS NULL OR len(json_keys(forecast)) = 0 THEN 'forecast_failed'
                   WHEN marine IS NULL OR len(json_keys(marine)) = 0 THEN 'forecast_only'
                   ELSE 'complete' END AS outcome
    FROM polls
)
SELECT harbor_id, polled_at, outcome, if(known, forecast_used, 0)::INT AS forecast_attempts,
       if(outcome IN ('forecast_only', 'complete'), marine_used, 0)::INT AS marine_attempts,
       if(known, forecast, NULL) AS forecast_body,
       if(outcome IN ('forecast_only', 'complete'), marine, NULL) AS marine_body
FROM outcomes
