-- needs: visits_base
SELECT route_id, CAST(dayofweek(scheduled_arrival) + 1 AS INTEGER) AS day_of_week,
    CAST(((hour(scheduled_arrival) * 3600 + minute(scheduled_arrival) * 60 + second(scheduled_arrival)) // 1800) * 1800 AS INTEGER) AS slot_tod,
    count(*) AS visits, avg(schedule_deviation) AS mean_deviation_sec,
    CASE WHEN count(schedule_deviation) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE schedule_deviation > 300) AS DOUBLE) / count(schedule_deviation) END AS late_share
FROM stop_visits
GROUP BY ALL
