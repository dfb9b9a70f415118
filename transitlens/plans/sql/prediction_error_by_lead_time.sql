-- needs: visits_base
WITH polls AS (
    SELECT DISTINCT * FROM arrival_polls
    WHERE predicted_arrival_time IS NOT NULL AND predicted_arrival_time <> 0
),
errors AS (
    SELECT p.route_id, floor((p.predicted_arrival_time - p.observed_at) / 60000.0) AS lead_min,
        (p.predicted_arrival_time // 1000) - (epoch(v.predicted_arrival) + 25200) AS error_sec
    FROM polls p
    JOIN stop_visits v
      ON v.route_id = p.route_id AND v.stop_id = p.stop_id
     AND v.trip_headsign IS NOT DISTINCT FROM p.trip_headsign
     AND v.scheduled_arrival = make_timestamp(((p.scheduled_arrival_time // 1000) - 25200) * 1000000)
    WHERE v.predicted_arrival IS NOT NULL
)
SELECT route_id, CAST(least(floor(lead_min / 5) * 5, 60) AS INTEGER) AS lead_bucket, count(*) AS polls,
    avg(error_sec) AS mean_error_sec, avg(abs(error_sec)) AS mean_abs_error_sec
FROM errors
WHERE lead_min >= 0
GROUP BY ALL
