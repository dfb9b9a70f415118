-- needs: visits_base, trips_base
SELECT route_id, route_direction, day_type, count(*) AS trips,
    count(*) FILTER (WHERE dropoff_deviation_sec < -60) AS early,
    count(*) FILTER (WHERE dropoff_deviation_sec BETWEEN -60 AND 300) AS on_time,
    count(*) FILTER (WHERE dropoff_deviation_sec > 300) AS late,
    CAST(count(*) FILTER (WHERE dropoff_deviation_sec BETWEEN -60 AND 300) AS DOUBLE) / count(*) AS on_time_share
FROM route_trips
WHERE dropoff_deviation_sec IS NOT NULL
GROUP BY route_id, route_direction, day_type
