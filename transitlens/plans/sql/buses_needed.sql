-- needs: visits_base, trips_base
WITH runs AS (
  SELECT route_id, CAST(scheduled_start - INTERVAL 3 HOUR AS DATE) AS service_date, route_direction AS d, scheduled_start AS s,
    scheduled_end + INTERVAL 300 SECOND AS free, greatest(coalesce(actual_end, scheduled_end), scheduled_start) + INTERVAL 300 SECOND AS really_free
  FROM route_trips),
-- At each start: the runs that have left this end of the line by then, less the buses that had come back to it.
lacking AS (
  SELECT a.route_id, a.service_date, a.d, a.s,
    count(*) FILTER (b.d = a.d AND b.s <= a.s) - count(*) FILTER (b.d <> a.d AND b.free <= a.s) AS scheduled,
    count(*) FILTER (b.d = a.d AND b.s <= a.s) - count(*) FILTER (b.d <> a.d AND b.really_free <= a.s) AS actual
  FROM (SELECT DISTINCT route_id, service_date, d, s FROM runs) a JOIN runs b USING (route_id, service_date) GROUP BY ALL),
ends AS (
  SELECT route_id, service_date, d, greatest(max(scheduled), 0) AS scheduled, greatest(max(actual), 0) AS actual FROM lacking GROUP BY ALL)
SELECT route_id, service_date, any_value(n) AS runs, sum(scheduled)::BIGINT AS buses_scheduled, sum(actual)::BIGINT AS buses_actual
FROM ends JOIN (SELECT route_id, service_date, count(*) AS n FROM runs GROUP BY ALL) USING (route_id, service_date) GROUP BY route_id, service_date
