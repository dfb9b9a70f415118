-- needs: visits_base, trips_base
SELECT route_id, route_direction, end_stop_id, count(*) AS trips,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY route_id, route_direction) AS share,
    avg(actual_min) AS mean_actual_min
FROM route_trips
GROUP BY route_id, route_direction, end_stop_id
