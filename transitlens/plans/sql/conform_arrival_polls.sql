SELECT *,
    CASE WHEN route_id IS NULL OR stop_id IS NULL OR trip_id IS NULL OR scheduled_arrival_time IS NULL THEN 'missing_key'
         WHEN scheduled_departure_time < scheduled_arrival_time THEN 'departure_before_arrival' END AS reason
FROM arrival_polls
