-- needs: visits_base
WITH v AS (SELECT *, CAST(scheduled_arrival - INTERVAL 3 HOUR AS DATE) AS day FROM stop_visits WHERE predicted_arrival IS NOT NULL),
rides AS (
  SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, a.route_id,
    epoch(b.predicted_arrival) - epoch(a.predicted_arrival) AS sec
  FROM v a JOIN v b ON a.route_id = b.route_id AND a.trip_id = b.trip_id AND a.trip_headsign = b.trip_headsign AND a.day = b.day
    AND b.stop_sequence > a.stop_sequence AND a.stop_id <> b.stop_id),
per_route AS (
  SELECT from_stop_id, to_stop_id, route_id, count(*) AS rides, avg(sec) / 60 AS mean_actual_min,
    CAST(quantile_disc(sec, 0.9) AS BIGINT) AS p90_actual_sec
  FROM rides GROUP BY ALL)
SELECT p.from_stop_id, p.to_stop_id, p.route_id, l.short_name AS route, rides, mean_actual_min, p90_actual_sec,
  row_number() OVER (PARTITION BY p.from_stop_id, p.to_stop_id ORDER BY p90_actual_sec, p.route_id) AS rank
FROM per_route p LEFT JOIN route_labels l ON l.route_id = p.route_id
WHERE (SELECT count(*) FROM per_route q WHERE q.from_stop_id = p.from_stop_id AND q.to_stop_id = p.to_stop_id) > 1
