-- needs: visits_base, trips_base
SELECT route_id, route, trip_headsign, trip_id, route_direction, start_stop_id, end_stop_id,
    scheduled_start, actual_start, scheduled_end, actual_end, pickup_deviation_sec, dropoff_deviation_sec,
    scheduled_min, actual_min, day_type, day_of_week, day_name
FROM route_trips
