-- needs: visits_base, headways_base
SELECT route_id, stop_id, trip_headsign, count(*) AS pairs,
    avg(scheduled_headway_sec) AS mean_scheduled_headway_sec, avg(actual_headway_sec) AS mean_actual_headway_sec,
    stddev_pop(actual_headway_sec) AS sd_actual_headway_sec
FROM headway_pairs
GROUP BY route_id, stop_id, trip_headsign
