-- Distinct stored responses, whether each body is readable, and its arrival records.
responses AS (
    SELECT DISTINCT * FROM arrival_responses
),
parsed AS (
    SELECT r.*, body IS NOT NULL AND coalesce(json_valid(body), false) AS readable,
        CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.data') END AS data_json
    FROM responses r
),
records AS (
    SELECT response_id, CAST(json_extract(body, '$.currentTime') AS BIGINT) AS observed_at,
        unnest(from_json(json_extract(body, '$.data.entry.arrivalsAndDepartures'),
            '[{"tripId": "VARCHAR", "tripHeadsign": "VARCHAR", "routeId": "VARCHAR", "stopId": "VARCHAR",
               "stopSequence": "INTEGER", "scheduledArrivalTime": "BIGINT", "scheduledDepartureTime": "BIGINT",
               "predictedArrivalTime": "BIGINT", "predictedDepartureTime": "BIGINT", "distanceFromStop": "DOUBLE",
               "numberOfStopsAway": "INTEGER", "scheduleDeviation": "INTEGER", "distanceAlongTrip": "DOUBLE",
               "vehicleId": "VARCHAR"}]')) AS r
    FROM parsed
    WHERE readable
),
poll_records AS (
    SELECT response_id, observed_at, r.tripId AS trip_id, r.tripHeadsign AS trip_headsign, r.routeId AS route_id,
        r.stopId AS stop_id, r.stopSequence AS stop_sequence, r.scheduledArrivalTime AS scheduled_arrival_time,
        r.scheduledDepartureTime AS scheduled_departure_time, r.predictedArrivalTime AS predicted_arrival_time,
        r.predictedDepartureTime AS predicted_departure_time, r.distanceFromStop AS distance_from_stop,
        r.numberOfStopsAway AS number_of_stops_away, r.scheduleDeviation AS schedule_deviation,
        r.distanceAlongTrip AS distance_along_trip, r.vehicleId AS vehicle_id
    FROM records
)
