-- needs: responses_base
SELECT response_id, observed_at, trip_id, trip_headsign, route_id, stop_id, stop_sequence, scheduled_arrival_time,
    predicted_arrival_time, number_of_stops_away, schedule_deviation
FROM poll_records r
WHERE r.stop_id IN (SELECT unnest(data.entry.stopIds) FROM route_stop_lists)
