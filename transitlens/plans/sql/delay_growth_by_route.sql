-- needs: visits_base, trips_base
SELECT route_id, route_direction, day_type, count(*) AS trips,
    avg(dropoff_deviation_sec - pickup_deviation_sec) AS mean_gain_sec,
    avg(CASE WHEN dropoff_deviation_sec - pickup_deviation_sec > 0 THEN 1.0 ELSE 0.0 END) AS share_gaining
FROM route_trips
WHERE pickup_deviation_sec IS NOT NULL AND dropoff_deviation_sec IS NOT NULL
GROUP BY route_id, route_direction, day_type
