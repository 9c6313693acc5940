-- uses: passages
SELECT camera_id,
       CASE WHEN first_zone IS NULL THEN 'unzoned'
            WHEN changes = 0 THEN if(first_zone = 'mouth', 'passed_by', 'stayed_inside')
            WHEN first_zone = 'mouth' THEN if(last_zone = 'inner', 'arrived', 'round_trip')
            ELSE if(last_zone = 'mouth', 'left', 'turned_back') END AS outcome,
       count(*) AS episodes, count(*) FILTER (closing_tick IS NULL) AS open_episodes, sum(points)::BIGINT AS points,
       coalesce(sum(changes), 0)::BIGINT AS zone_changes
FROM passages GROUP BY ALL
