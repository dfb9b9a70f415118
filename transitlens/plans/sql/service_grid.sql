-- needs: visits_base, trips_base
SELECT d.route_id, d.route_direction, CAST(w.day_of_week AS INTEGER) AS day_of_week,
    CASE w.day_of_week WHEN 1 THEN 'Sunday' WHEN 7 THEN 'Saturday' ELSE 'Weekday' END AS day_type,
    s.slot_tod, s.slot_hhmm, s.window_start_tod, s.window_end_tod
FROM (SELECT DISTINCT route_id, route_direction FROM route_trips) d,
     range(1, 8) w(day_of_week),
     day_slots s
