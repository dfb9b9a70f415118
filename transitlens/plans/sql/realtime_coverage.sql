SELECT route_id, CAST((((scheduled_arrival_time // 1000) - 25200) % 86400) // 3600 AS INTEGER) AS hour,
    count(*) AS polls,
    count(*) FILTER (WHERE predicted_arrival_time = 0) AS zero_predictions,
    count(*) FILTER (WHERE predicted_arrival_time IS NULL) AS null_predictions,
    CAST(count(*) - count(*) FILTER (WHERE predicted_arrival_time = 0)
         - count(*) FILTER (WHERE predicted_arrival_time IS NULL) AS DOUBLE) / count(*) AS coverage
FROM arrival_polls
GROUP BY ALL
