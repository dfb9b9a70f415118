WITH calls AS (
  SELECT *, CAST(make_timestamp(scheduled_arrival_time * 1000) - INTERVAL 10 HOUR AS DATE) AS service_date
  FROM arrival_polls WHERE stop_sequence IS NOT NULL),
dates AS (
  SELECT route_id, trip_id, service_date, count(DISTINCT stop_sequence) AS n FROM calls GROUP BY ALL),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, trip_id ORDER BY n DESC, service_date DESC) AS nth FROM dates),
days AS (
  SELECT route_id, trip_id, max(CAST(isodow(service_date) <= 5 AS INTEGER)) AS weekday,
    max(CAST(isodow(service_date) = 6 AS INTEGER)) AS saturday, max(CAST(isodow(service_date) = 7 AS INTEGER)) AS sunday
  FROM dates GROUP BY ALL),
times AS (
  SELECT route_id, trip_id, stop_sequence, stop_id, service_date, observed_at,
    scheduled_arrival_time // 1000 - 25200 - epoch(service_date)::BIGINT AS arrival_sec,
    scheduled_departure_time // 1000 - 25200 - epoch(service_date)::BIGINT AS departure_sec
  FROM calls JOIN (SELECT route_id, trip_id, service_date FROM chosen WHERE nth = 1) USING (route_id, trip_id, service_date))
SELECT route_id, trip_id, stop_sequence, stop_id, service_date, arrival_sec, departure_sec, weekday, saturday, sunday
FROM times JOIN days USING (route_id, trip_id)
QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, stop_sequence ORDER BY observed_at DESC, stop_id, arrival_sec, departure_sec) = 1
