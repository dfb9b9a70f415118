-- needs: visits_base
SELECT route_id, trip_id, CAST(scheduled_arrival - INTERVAL 3 HOUR AS DATE) AS service_date,
    count(*) AS visits, max(stop_sequence) AS max_stop_sequence,
    CAST(count(*) AS DOUBLE) / max(stop_sequence) AS completeness,
    count(predicted_arrival) AS with_prediction
FROM stop_visits
WHERE stop_sequence IS NOT NULL
GROUP BY ALL
