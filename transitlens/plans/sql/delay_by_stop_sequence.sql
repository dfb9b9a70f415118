-- needs: visits_base
SELECT route_id, trip_headsign, stop_sequence, count(*) AS visits, avg(schedule_deviation) AS mean_deviation_sec,
    count(DISTINCT stop_id) AS stops
FROM stop_visits
WHERE stop_sequence IS NOT NULL AND trip_headsign IS NOT NULL
GROUP BY route_id, trip_headsign, stop_sequence
