-- needs: visits_base, headways_base
SELECT route_id, stop_id, trip_headsign, hour(first_scheduled_arrival) AS hour, count(*) AS pairs,
    sum(s * s) / (2 * sum(s)) AS scheduled_wait_sec,
    CASE WHEN sum(a) > 0 THEN sum(a * a) / (2 * sum(a)) END AS actual_wait_sec,
    CASE WHEN sum(a) > 0 THEN sum(a * a) / (2 * sum(a)) END - sum(s * s) / (2 * sum(s)) AS excess_wait_sec
FROM (
    SELECT route_id, stop_id, trip_headsign, first_scheduled_arrival,
        CAST(scheduled_headway_sec AS DOUBLE) AS s, CAST(greatest(actual_headway_sec, 0) AS DOUBLE) AS a
    FROM headway_pairs
    WHERE scheduled_headway_sec > 0
) p
GROUP BY route_id, stop_id, trip_headsign, hour(first_scheduled_arrival)
