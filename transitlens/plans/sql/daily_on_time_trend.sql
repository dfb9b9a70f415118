-- needs: visits_base, trips_base
SELECT route_id, route_direction, CAST(scheduled_start AS DATE) AS service_date, count(*) AS trips,
    count(*) FILTER (WHERE dropoff_deviation_sec BETWEEN -60 AND 300) AS on_time,
    avg(dropoff_deviation_sec) AS mean_dropoff_deviation_sec,
    CAST(count(*) FILTER (WHERE dropoff_deviation_sec BETWEEN -60 AND 300) AS DOUBLE) / count(*) AS on_time_share
FROM route_trips
WHERE dropoff_deviation_sec IS NOT NULL
GROUP BY ALL
