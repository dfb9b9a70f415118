-- needs: visits_base, trips_base
SELECT DISTINCT
    CAST(hour(t.scheduled_start) * 3600 + minute(t.scheduled_start) * 60 + second(t.scheduled_start) AS INTEGER) AS start_tod,
    CAST(hour(t.scheduled_end) * 3600 + minute(t.scheduled_end) * 60 + second(t.scheduled_end) AS INTEGER) AS scheduled_end_tod,
    CAST(hour(t.actual_end) * 3600 + minute(t.actual_end) * 60 + second(t.actual_end) AS INTEGER) AS actual_end_tod,
    t.route_id, t.route_direction,
    CASE d.day_of_week WHEN 1 THEN 'Sunday' WHEN 7 THEN 'Saturday' ELSE 'Weekday' END AS day_type,
    d.day_of_week
FROM route_trips t
LEFT JOIN service_days d ON d.service_date = CAST(t.scheduled_start AS DATE)
