-- needs: visits_base, trips_base, profile_base
SELECT route_id, route_direction, day_type, slot_tod,
    printf('%02d:%02d:%02d', slot_tod // 3600, (slot_tod % 3600) // 60, slot_tod % 60) AS slot_time,
    slot_hhmm, trip_headsign, scheduled_avg, actual_avg
FROM travel_time_profile
