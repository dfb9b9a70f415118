-- needs: responses_base
SELECT response_id, observed_at, trip_id, route_id, stop_id, scheduled_arrival_time, predicted_arrival_time,
    number_of_stops_away, schedule_deviation
FROM poll_records
