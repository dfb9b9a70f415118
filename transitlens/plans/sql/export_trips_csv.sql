-- needs: visits_base, trips_base
SELECT route_id, trip_id, trip_headsign, route_direction, start_stop_id, end_stop_id, scheduled_start, scheduled_end,
    actual_start, actual_end, scheduled_min, actual_min, day_type
FROM route_trips
