-- needs: visits_base, trips_base
SELECT * FROM (
    SELECT route_id,
        CAST(row_number() OVER (PARTITION BY route_id
            ORDER BY dropoff_deviation_sec DESC, scheduled_start, trip_id, start_stop_id, trip_headsign,
                     route_direction) AS INTEGER) AS rank,
        trip_id, trip_headsign, route_direction, start_stop_id, scheduled_start, dropoff_deviation_sec, actual_min
    FROM route_trips
    WHERE dropoff_deviation_sec IS NOT NULL) r
WHERE rank <= 10
