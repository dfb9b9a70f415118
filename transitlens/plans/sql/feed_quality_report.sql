WITH dated AS (
    SELECT p.*, CAST(make_timestamp(((scheduled_arrival_time // 1000) - 25200) * 1000000) AS DATE) AS service_date
    FROM arrival_polls p
),
counts AS (
    SELECT route_id, service_date, count(*) AS polls,
        count(*) FILTER (WHERE predicted_arrival_time = 0) AS zero_predictions,
        count(*) FILTER (WHERE predicted_arrival_time IS NULL) AS null_predictions,
        count(*) FILTER (WHERE trip_headsign IS NULL) AS null_headsigns,
        count(*) FILTER (WHERE number_of_stops_away IS NULL) AS null_stops_away
    FROM dated GROUP BY route_id, service_date
),
visit_counts AS (
    SELECT route_id, service_date, count(*) AS visits
    FROM (SELECT DISTINCT route_id, service_date, stop_id, trip_headsign, scheduled_arrival_time FROM dated) v
    GROUP BY route_id, service_date
),
distinct_rows AS (
    SELECT route_id, service_date, count(*) AS n FROM (SELECT DISTINCT * FROM dated) d GROUP BY route_id, service_date
)
SELECT c.route_id, c.service_date, c.polls, v.visits, c.zero_predictions, c.null_predictions, c.null_headsigns,
    c.null_stops_away, c.polls - d.n AS exact_repeats
FROM counts c
JOIN visit_counts v ON v.route_id = c.route_id AND v.service_date = c.service_date
JOIN distinct_rows d ON d.route_id = c.route_id AND d.service_date = c.service_date
