-- needs: responses_base
SELECT vehicle_id,
    CAST(make_timestamp(((scheduled_arrival_time // 1000) - 25200) * 1000000) AS DATE) AS service_date,
    count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
    make_timestamp(((min(scheduled_arrival_time) // 1000) - 25200) * 1000000) AS first_scheduled,
    make_timestamp(((max(scheduled_arrival_time) // 1000) - 25200) * 1000000) AS last_scheduled
FROM poll_records
WHERE vehicle_id IS NOT NULL AND vehicle_id <> ''
GROUP BY ALL
