-- Pairs of visits of one run at consecutive stops, the second 0 to 3600 s after the first.
segment_pairs AS (
    SELECT a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        a.scheduled_arrival AS from_scheduled, b.scheduled_arrival AS to_scheduled,
        a.predicted_arrival AS from_predicted, b.predicted_arrival AS to_predicted,
        a.trip_id, a.trip_headsign,
        date_diff('second', a.scheduled_arrival, b.scheduled_arrival) AS scheduled_sec,
        date_diff('second', a.predicted_arrival, b.predicted_arrival) AS actual_sec
    FROM stop_visits a
    JOIN stop_visits b
      ON b.route_id = a.route_id AND b.trip_id = a.trip_id AND b.trip_headsign = a.trip_headsign
     AND b.stop_sequence = a.stop_sequence + 1
     AND date_diff('second', a.scheduled_arrival, b.scheduled_arrival) BETWEEN 0 AND 3600
)
