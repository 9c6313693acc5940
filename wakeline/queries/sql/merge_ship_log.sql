-- uses: ships, parse_ship_log
WITH usable AS (SELECT * EXCLUDE (timestamp) FROM parse_ship_log WHERE ts IS NOT NULL AND location IS NOT NULL)
SELECT DISTINCT * EXCLUDE (hour), 'kept' AS origin FROM ships WHERE seq NOT IN (SELECT seq FROM usable)
UNION ALL BY NAME
SELECT *, if(seq IN (SELECT seq FROM ships), 'replaced', 'added') AS origin FROM usable
