-- needs: visits_base, trips_base, profile_base
SELECT route_id, trip_headsign, trip_id, route_direction, start_stop_id, scheduled_start,
    slot_day_of_week, slot_tod, slot_day_type, scheduled_min, actual_min
FROM trip_slots
