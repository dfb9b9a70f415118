WITH per_visit AS (
    SELECT route_id, make_timestamp(((((observed_at // 1000) - 25200) // 900) * 900) * 1000000) AS window_start,
        stop_id, trip_headsign, scheduled_arrival_time,
        max(CASE WHEN schedule_deviation > 300 THEN 1 ELSE 0 END) AS late
    FROM arrival_polls
    WHERE schedule_deviation IS NOT NULL
    GROUP BY ALL
)
SELECT route_id, window_start, count(*) AS visits, CAST(sum(late) AS BIGINT) AS late_visits
FROM per_visit
GROUP BY route_id, window_start
HAVING count(*) >= 5 AND sum(late) >= 0.5 * count(*)
