WITH seen AS (
  SELECT DISTINCT route_id, trip_id,
    CAST(make_timestamp(scheduled_arrival_time * 1000) - INTERVAL 10 HOUR AS DATE) AS service_date
  FROM arrival_polls),
dated AS (
  SELECT *, CASE dayofweek(service_date) WHEN 0 THEN 'Sunday' WHEN 6 THEN 'Saturday' ELSE 'Weekday' END AS day_type FROM seen),
dates AS (SELECT DISTINCT service_date, day_type FROM dated),
due AS (
  SELECT DISTINCT t.route_id, t.trip_id, d.service_date, d.day_type
  FROM dated t JOIN dates d ON d.day_type = t.day_type)
SELECT u.route_id, u.trip_id, u.service_date, u.day_type,
  (SELECT count(*) FROM dates d WHERE d.day_type = u.day_type) AS due_dates,
  (SELECT count(*) FROM dated s WHERE s.route_id = u.route_id AND s.trip_id = u.trip_id AND s.day_type = u.day_type) AS observed_dates
FROM due u
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.route_id = u.route_id AND s.trip_id = u.trip_id AND s.service_date = u.service_date)
