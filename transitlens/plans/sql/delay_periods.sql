-- needs: visits_base, trips_base
-- Tries every way to cut a route's days; meant for feeds of a week or two.
WITH runs AS (
  SELECT route_id, CAST(scheduled_start - INTERVAL 3 HOUR AS DATE) AS service_date, dropoff_deviation_sec AS x
  FROM route_trips WHERE dropoff_deviation_sec IS NOT NULL),
days AS (
  SELECT route_id, service_date, row_number() OVER (PARTITION BY route_id ORDER BY service_date) AS n FROM (SELECT DISTINCT route_id, service_date FROM runs)),
routes AS (
  SELECT route_id, 3 * var_pop(x) * ln(count(*)) AS penalty, max(n) AS n_days FROM runs JOIN days USING (route_id, service_date) GROUP BY route_id),
ways AS (
  SELECT route_id, penalty, unnest(range(1::BIGINT << (n_days - 1))) AS cuts FROM routes),
dealt AS (
  SELECT route_id, cuts, penalty, service_date, 1 + bit_count(cuts & ((1::BIGINT << (n - 1)) - 1)) AS period FROM ways JOIN days USING (route_id)),
periods AS (
  SELECT route_id, cuts, any_value(penalty) AS penalty, period, min(service_date) AS first_date, max(service_date) AS last_date,
    count(*) AS runs, avg(x) AS mean_deviation_sec, count(*) * var_pop(x) AS cost
  FROM dealt JOIN runs USING (route_id, service_date) GROUP BY route_id, cuts, period),
best AS (
  SELECT route_id, cuts FROM periods GROUP BY route_id, cuts
  QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY round(sum(cost + penalty), 4), count(*)) = 1)
SELECT route_id, period::INTEGER AS period, first_date, last_date, runs, mean_deviation_sec,
  mean_deviation_sec - lag(mean_deviation_sec) OVER (PARTITION BY route_id ORDER BY period) AS change_sec
FROM periods JOIN best USING (route_id, cuts)
