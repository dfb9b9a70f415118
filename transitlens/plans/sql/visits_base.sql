-- Closest poll of each visit, localized and labelled (shared by the stop-visit queries).
best_poll AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (
            PARTITION BY route_id, stop_id, trip_headsign, scheduled_arrival_time
            ORDER BY abs(number_of_stops_away) ASC NULLS FIRST, observed_at DESC,
                     trip_id ASC NULLS FIRST, stop_sequence ASC NULLS FIRST,
                     scheduled_departure_time ASC NULLS FIRST, predicted_arrival_time ASC NULLS FIRST,
                     predicted_departure_time ASC NULLS FIRST, distance_from_stop ASC NULLS FIRST,
                     schedule_deviation ASC NULLS FIRST, distance_along_trip ASC NULLS FIRST) AS rn
        FROM arrival_polls p) ranked
    WHERE rn = 1
),
one_route_name AS (
    SELECT route_id, min(short_name) AS route FROM route_labels GROUP BY route_id
),
one_terminal AS (
    SELECT route_id, stop_id, label FROM (
        SELECT route_id, stop_id, label, row_number() OVER (
            PARTITION BY route_id, stop_id
            ORDER BY CASE label WHEN 'Start - South' THEN 1 WHEN 'Stop - South' THEN 2
                                WHEN 'Start - North' THEN 3 WHEN 'Stop - North' THEN 4 ELSE 5 END, label) AS rn
        FROM route_terminals WHERE label IS NOT NULL) t
    WHERE rn = 1
),
one_place AS (
    SELECT stop_id, stop_name, latitude, longitude FROM (
        SELECT *, row_number() OVER (
            PARTITION BY stop_id
            ORDER BY latitude IS NULL, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
                     stop_name ASC NULLS FIRST) AS rn
        FROM stop_places) t
    WHERE rn = 1
),
stop_visits AS (
    SELECT b.route_id, b.stop_id, b.trip_headsign, b.trip_id, b.stop_sequence, b.observed_at,
        make_timestamp(((b.scheduled_arrival_time // 1000) - 25200) * 1000000) AS scheduled_arrival,
        make_timestamp(((b.scheduled_departure_time // 1000) - 25200) * 1000000) AS scheduled_departure,
        make_timestamp(CASE WHEN b.predicted_arrival_time = 0
                            THEN (b.scheduled_arrival_time // 1000) - 25200 + b.schedule_deviation
                            ELSE (b.predicted_arrival_time // 1000) - 25200 END * 1000000) AS predicted_arrival,
        make_timestamp(CASE WHEN b.predicted_departure_time = 0
                            THEN (b.scheduled_departure_time // 1000) - 25200 + b.schedule_deviation
                            ELSE (b.predicted_departure_time // 1000) - 25200 END * 1000000) AS predicted_departure,
        b.distance_from_stop, b.number_of_stops_away, b.schedule_deviation, b.distance_along_trip,
        n.route,
        split_part(t.label, ' - ', 1) AS role,
        split_part(t.label, ' - ', 2) AS direction,
        pl.latitude, pl.longitude
    FROM best_poll b
    LEFT JOIN one_route_name n ON n.route_id = b.route_id
    LEFT JOIN one_terminal t ON t.route_id = b.route_id AND t.stop_id = b.stop_id
    LEFT JOIN one_place pl ON pl.stop_id = b.stop_id
)
