-- Stored polls plus the records of stored responses, exact repeats once.
refresh_polls AS (
    SELECT DISTINCT * FROM (
        SELECT observed_at, trip_id, trip_headsign, route_id, stop_id, stop_sequence, scheduled_arrival_time,
            scheduled_departure_time, predicted_arrival_time, predicted_departure_time, distance_from_stop,
            number_of_stops_away, schedule_deviation, distance_along_trip
        FROM arrival_polls
        UNION ALL
        SELECT observed_at, trip_id, trip_headsign, route_id, stop_id, stop_sequence, scheduled_arrival_time,
            scheduled_departure_time, predicted_arrival_time, predicted_departure_time, distance_from_stop,
            number_of_stops_away, schedule_deviation, distance_along_trip
        FROM poll_records) u
)
