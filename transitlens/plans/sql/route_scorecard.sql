-- needs: visits_base, trips_base
SELECT p.route_id, n.route, p.polls, p.coverage, coalesce(t.trips, 0) AS trips, t.on_time_share, t.mean_actual_min
FROM (SELECT route_id, count(*) AS polls,
             CAST(count(*) FILTER (WHERE predicted_arrival_time IS NOT NULL AND predicted_arrival_time <> 0) AS DOUBLE)
                 / count(*) AS coverage
      FROM arrival_polls GROUP BY route_id) p
LEFT JOIN (SELECT route_id, count(*) AS trips,
                  CASE WHEN count(dropoff_deviation_sec) = 0 THEN NULL
                       ELSE CAST(count(*) FILTER (WHERE dropoff_deviation_sec BETWEEN -60 AND 300) AS DOUBLE)
                            / count(dropoff_deviation_sec) END AS on_time_share,
                  avg(actual_min) AS mean_actual_min
           FROM route_trips GROUP BY route_id) t ON t.route_id = p.route_id
LEFT JOIN one_route_name n ON n.route_id = p.route_id
