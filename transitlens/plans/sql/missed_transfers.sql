-- needs: visits_base
WITH ranked AS (
  SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, a.predicted_arrival, b.predicted_departure,
    row_number() OVER (PARTITION BY a.stop_id, a.route_id, a.trip_headsign, a.scheduled_arrival, b.route_id
                       ORDER BY b.scheduled_arrival, b.trip_id, b.trip_headsign) AS r
  FROM stop_visits a JOIN stop_visits b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
    AND b.scheduled_arrival >= a.scheduled_arrival AND b.scheduled_arrival <= a.scheduled_arrival + INTERVAL 900 SECOND
  WHERE a.trip_headsign IS NOT NULL AND b.trip_headsign IS NOT NULL)
SELECT stop_id, from_route_id, to_route_id, count(*) AS transfers,
  count(*) FILTER (WHERE predicted_departure < predicted_arrival) AS missed,
  count(*) FILTER (WHERE predicted_departure < predicted_arrival) / count(*) AS missed_share
FROM ranked WHERE r = 1 AND predicted_arrival IS NOT NULL AND predicted_departure IS NOT NULL
GROUP BY ALL
