-- Consecutive visits of a route stop and headsign on one service day.
headway_pairs AS (
    SELECT route_id, stop_id, trip_headsign, service_date,
        trip_id AS first_trip_id, next_trip AS second_trip_id, scheduled_arrival AS first_scheduled_arrival,
        date_diff('second', scheduled_arrival, next_sched) AS scheduled_headway_sec,
        date_diff('second', predicted_arrival, next_pred) AS actual_headway_sec
    FROM (
        SELECT route_id, stop_id, trip_headsign, trip_id, scheduled_arrival, predicted_arrival,
            CAST(scheduled_arrival AS DATE) AS service_date,
            lead(trip_id) OVER w AS next_trip, lead(scheduled_arrival) OVER w AS next_sched,
            lead(predicted_arrival) OVER w AS next_pred,
            lead(1) OVER w AS has_next
        FROM stop_visits
        WHERE trip_headsign IS NOT NULL
        WINDOW w AS (PARTITION BY route_id, stop_id, trip_headsign, CAST(scheduled_arrival AS DATE)
                     ORDER BY scheduled_arrival, trip_id)) x
    WHERE has_next IS NOT NULL AND predicted_arrival IS NOT NULL AND next_pred IS NOT NULL
)
