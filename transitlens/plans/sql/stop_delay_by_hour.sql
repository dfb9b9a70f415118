-- needs: visits_base
SELECT route_id, stop_id,
    CASE dayofweek(scheduled_arrival) WHEN 0 THEN 'Sunday' WHEN 6 THEN 'Saturday' ELSE 'Weekday' END AS day_type,
    CAST(hour(scheduled_arrival) AS INTEGER) AS hour,
    count(*) AS visits, avg(schedule_deviation) AS mean_deviation_sec, max(schedule_deviation) AS max_deviation_sec
FROM stop_visits
GROUP BY ALL
