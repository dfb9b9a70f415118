WITH calls AS (
  SELECT DISTINCT route_id, trip_id, CAST(make_timestamp(scheduled_arrival_time * 1000) - INTERVAL 10 HOUR AS DATE) AS service_date,
    scheduled_arrival_time AS t, stop_id, latitude
  FROM arrival_polls LEFT JOIN (SELECT stop_id, avg(latitude) AS latitude FROM stop_places GROUP BY stop_id) USING (stop_id)),
ordered AS (
  SELECT *, row_number() OVER run AS n, row_number() OVER back AS n_back,
    row_number() OVER (PARTITION BY route_id, trip_id, service_date ORDER BY latitude IS NULL, t, stop_id) AS located,
    row_number() OVER (PARTITION BY route_id, trip_id, service_date ORDER BY latitude IS NULL, t DESC, stop_id DESC) AS located_back
  FROM calls WINDOW run AS (PARTITION BY route_id, trip_id, service_date ORDER BY t, stop_id),
    back AS (PARTITION BY route_id, trip_id, service_date ORDER BY t DESC, stop_id DESC)),
runs AS (
  SELECT route_id, trip_id, service_date, max(stop_id) FILTER (n = 1) AS first_stop, max(stop_id) FILTER (n_back = 1) AS last_stop,
    max(latitude) FILTER (located = 1) AS first_latitude, max(latitude) FILTER (located_back = 1) AS last_latitude
  FROM ordered GROUP BY ALL),
heading AS (
  SELECT *, CASE WHEN last_latitude < first_latitude THEN 'South' ELSE 'North' END AS direction FROM runs WHERE last_latitude <> first_latitude),
ends AS (
  SELECT route_id, direction, first_stop AS stop_id, 'Start - ' || direction AS label FROM heading
  UNION ALL SELECT route_id, direction, last_stop, 'Stop - ' || direction FROM heading),
totals AS (SELECT route_id, direction, count(*) AS n FROM heading GROUP BY ALL)
SELECT route_id, stop_id, label, count(*) AS runs, count(*) / any_value(n) AS share
FROM ends JOIN totals USING (route_id, direction) GROUP BY route_id, stop_id, label HAVING count(*) / any_value(n) >= 0.05
