SELECT route_id,
    make_timestamp(((((observed_at // 1000) - 25200) // 900) * 900) * 1000000) AS window_start,
    count(*) AS polls, avg(schedule_deviation) AS mean_deviation_sec,
    count(*) FILTER (WHERE predicted_arrival_time = 0) AS zero_predictions
FROM arrival_polls
GROUP BY ALL
