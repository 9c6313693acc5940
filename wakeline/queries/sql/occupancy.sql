SELECT location, max(enter_total) AS enter_total, max(exit_total) AS exit_total,
       max(enter_total) - max(exit_total) AS occupancy
FROM ship_events GROUP BY location
