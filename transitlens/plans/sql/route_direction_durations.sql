-- needs: visits_base, trips_base
SELECT route_id, route_direction, count(*) AS trips,
    avg(scheduled_min) AS scheduled_avg_min, avg(actual_min) AS actual_avg_min,
    avg(pickup_deviation_sec) / 60.0 AS pickup_dev_avg_min, avg(dropoff_deviation_sec) / 60.0 AS dropoff_dev_avg_min
FROM route_trips
GROUP BY route_id, route_direction
