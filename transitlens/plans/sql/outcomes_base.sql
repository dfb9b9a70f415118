-- Observed runs matched to each suggestion, scored against the target slot.
observed_runs AS (
    SELECT DISTINCT route_id, route_direction, day_type,
        CAST(hour(scheduled_start) * 3600 + minute(scheduled_start) * 60 + second(scheduled_start) AS INTEGER) AS start_tod,
        CAST(hour(scheduled_end) * 3600 + minute(scheduled_end) * 60 + second(scheduled_end) AS INTEGER) AS scheduled_end_tod,
        CAST(hour(actual_end) * 3600 + minute(actual_end) * 60 + second(actual_end) AS INTEGER) AS actual_end_tod
    FROM route_trips
),
matched AS (
    SELECT s.*,
        CASE WHEN s.grab = 1 OR s.used_fallback = 1
             THEN CASE WHEN s.day_type = 'Sunday' THEN 'Saturday' ELSE 'Weekday' END
             ELSE s.day_type END AS search_day_type,
        r.actual_end_tod
    FROM suggest_departures s
    LEFT JOIN observed_runs r
      ON r.route_id = s.route_id AND r.route_direction = s.route_direction
     AND r.day_type = CASE WHEN s.grab = 1 OR s.used_fallback = 1
                           THEN CASE WHEN s.day_type = 'Sunday' THEN 'Saturday' ELSE 'Weekday' END
                           ELSE s.day_type END
     AND r.start_tod = s.suggested_tod
),
scored AS (
    SELECT m.*,
        CASE WHEN m.slot_tod IN (0, 1800) AND m.actual_end_tod // 3600 = 23 THEN 0
             WHEN m.actual_end_tod > m.slot_tod THEN 1 ELSE 0 END AS late
    FROM matched m
),
departure_outcomes AS (
    SELECT s.*,
        CASE WHEN late = 1 THEN abs(actual_end_tod - slot_tod) / 60.0 ELSE 0.0 END AS minutes_late
    FROM scored s
)
