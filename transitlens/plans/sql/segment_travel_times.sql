-- needs: visits_base, segments_base
SELECT route_id, from_stop_id, to_stop_id, count(*) AS segments,
    avg(scheduled_sec) AS mean_scheduled_sec, avg(actual_sec) AS mean_actual_sec
FROM segment_pairs
GROUP BY route_id, from_stop_id, to_stop_id
