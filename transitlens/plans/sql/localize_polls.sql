SELECT observed_at, route_id, stop_id, trip_id,
    make_timestamp(((scheduled_arrival_time // 1000) - 25200) * 1000000) AS scheduled_arrival,
    make_timestamp(((scheduled_departure_time // 1000) - 25200) * 1000000) AS scheduled_departure,
    make_timestamp(CASE WHEN predicted_arrival_time = 0 THEN (scheduled_arrival_time // 1000) - 25200 + schedule_deviation
                        ELSE (predicted_arrival_time // 1000) - 25200 END * 1000000) AS predicted_arrival,
    make_timestamp(CASE WHEN predicted_departure_time = 0 THEN (scheduled_departure_time // 1000) - 25200 + schedule_deviation
                        ELSE (predicted_departure_time // 1000) - 25200 END * 1000000) AS predicted_departure,
    CASE WHEN predicted_arrival_time = 0 THEN 1 ELSE 0 END AS imputed,
    CAST(((scheduled_arrival_time // 1000) - 25200) % 86400 AS INTEGER) AS scheduled_tod,
    CAST((CASE WHEN predicted_arrival_time = 0 THEN (scheduled_arrival_time // 1000) - 25200 + schedule_deviation
               ELSE (predicted_arrival_time // 1000) - 25200 END) % 86400 AS INTEGER) AS predicted_tod,
    CAST(make_timestamp(((scheduled_arrival_time // 1000) - 25200) * 1000000) AS DATE) AS service_date
FROM arrival_polls
