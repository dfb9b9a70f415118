-- Terminal visits numbered per route, and runs paired by position (shared by the run queries).
endpoint_visits AS (
    SELECT v.*, CAST(row_number() OVER (
        PARTITION BY route_id
        ORDER BY trip_headsign ASC NULLS FIRST, direction ASC NULLS FIRST, trip_id ASC NULLS FIRST,
                 scheduled_arrival ASC NULLS FIRST, stop_sequence ASC NULLS FIRST, stop_id ASC NULLS FIRST)
        AS INTEGER) AS position
    FROM stop_visits v
    WHERE role IN ('Start', 'Stop') AND latitude IS NOT NULL
),
route_trips AS (
    SELECT a.route_id, a.route, a.trip_headsign, a.trip_id,
        CASE WHEN a.direction = 'South' THEN 0 ELSE 1 END AS route_direction,
        a.stop_id AS start_stop_id, b.stop_id AS end_stop_id,
        a.scheduled_arrival AS scheduled_start, a.predicted_arrival AS actual_start,
        b.scheduled_arrival AS scheduled_end, b.predicted_arrival AS actual_end,
        a.schedule_deviation AS pickup_deviation_sec, b.schedule_deviation AS dropoff_deviation_sec,
        date_diff('second', a.scheduled_arrival, b.scheduled_arrival) AS scheduled_sec,
        date_diff('second', a.predicted_arrival, b.predicted_arrival) AS actual_sec,
        date_diff('second', a.scheduled_arrival, b.scheduled_arrival) / 60.0 AS scheduled_min,
        date_diff('second', a.predicted_arrival, b.predicted_arrival) / 60.0 AS actual_min,
        CASE dayofweek(a.scheduled_arrival) WHEN 0 THEN 'Sunday' WHEN 6 THEN 'Saturday' ELSE 'Weekday' END AS day_type,
        CAST(dayofweek(a.scheduled_arrival) + 1 AS INTEGER) AS day_of_week,
        dayname(a.scheduled_arrival) AS day_name
    FROM endpoint_visits a
    JOIN endpoint_visits b
      ON b.route_id = a.route_id AND b.position = a.position + 1
     AND a.role = 'Start' AND b.role = 'Stop'
     AND a.trip_headsign = b.trip_headsign AND a.direction = b.direction AND a.trip_id = b.trip_id
)
