WITH points AS (
  SELECT route_id, trip_id, CAST(make_timestamp(scheduled_arrival_time * 1000) - INTERVAL 10 HOUR AS DATE) AS service_date,
    observed_at AS t, avg(distance_along_trip) AS d
  FROM (SELECT DISTINCT * FROM arrival_polls WHERE distance_along_trip IS NOT NULL) GROUP BY ALL),
neighbours AS (
  SELECT *, lead(t) OVER w AS t2, lead(d) OVER w AS d2 FROM points
  WINDOW w AS (PARTITION BY route_id, trip_id, service_date ORDER BY t)),
minutes AS (
  SELECT *, unnest(generate_series(t - t % 60000, coalesce(t2, t), 60000)) AS m FROM neighbours)
SELECT route_id, trip_id, service_date, make_timestamp(m * 1000) - INTERVAL 7 HOUR AS minute,
  CASE WHEN m = t THEN d ELSE d + (d2 - d) * (m - t) / (t2 - t) END AS distance_m
FROM minutes WHERE m = t OR (m > t AND m < t2 AND t2 - t <= 600000)
