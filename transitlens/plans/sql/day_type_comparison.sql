-- needs: visits_base, trips_base
SELECT route_id, route_direction,
    avg(actual_min) FILTER (WHERE day_type = 'Weekday') AS weekday_actual_min,
    avg(actual_min) FILTER (WHERE day_type = 'Saturday') AS saturday_actual_min,
    avg(actual_min) FILTER (WHERE day_type = 'Sunday') AS sunday_actual_min,
    avg(scheduled_min) FILTER (WHERE day_type = 'Weekday') AS weekday_scheduled_min,
    avg(scheduled_min) FILTER (WHERE day_type = 'Saturday') AS saturday_scheduled_min,
    avg(scheduled_min) FILTER (WHERE day_type = 'Sunday') AS sunday_scheduled_min
FROM route_trips
GROUP BY route_id, route_direction
