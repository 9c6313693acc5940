-- Enters and exits with a time and a location.
-- uses: ships
SELECT * FROM ships WHERE ts IS NOT NULL AND location IS NOT NULL AND event IN ('enter', 'exit')
