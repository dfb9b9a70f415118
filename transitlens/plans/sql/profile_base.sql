-- Runs counted in every week slot within one hour of their scheduled end, and the dense profile.
week_slot AS (
    SELECT k, CAST(k // 48 + 1 AS INTEGER) AS slot_day_of_week, CAST((k % 48) * 1800 AS INTEGER) AS slot_tod,
        CASE k // 48 + 1 WHEN 1 THEN 'Sunday' WHEN 7 THEN 'Saturday' ELSE 'Weekday' END AS slot_day_type
    FROM range(0, 336) r(k)
),
trip_slots AS (
    SELECT t.*, s.slot_day_of_week, s.slot_tod, s.slot_day_type
    FROM route_trips t
    JOIN week_slot s
      ON abs(1800 * s.k - ((t.day_of_week - 1) * 86400
            + hour(t.scheduled_end) * 3600 + minute(t.scheduled_end) * 60 + second(t.scheduled_end))) <= 3600
),
slot_avgs AS (
    SELECT route_id, route_direction, slot_day_type AS day_type, slot_tod, trip_headsign,
        CASE WHEN count(scheduled_sec) = 0 THEN NULL
             ELSE CAST(sum(scheduled_sec) AS DOUBLE) / (CAST(count(scheduled_sec) AS DOUBLE) * 60.0) END AS scheduled_avg,
        CASE WHEN count(actual_sec) = 0 THEN NULL
             ELSE CAST(sum(actual_sec) AS DOUBLE) / (CAST(count(actual_sec) AS DOUBLE) * 60.0) END AS actual_avg
    FROM trip_slots
    GROUP BY route_id, route_direction, slot_day_type, slot_tod, trip_headsign
),
profile_grid AS (
    SELECT d.route_id, d.route_direction, t.day_type, s.slot_tod, s.slot_hhmm
    FROM (SELECT DISTINCT route_id, route_direction FROM route_trips) d,
         (VALUES ('Weekday'), ('Saturday'), ('Sunday')) t(day_type),
         day_slots s
),
travel_time_profile AS (
    SELECT g.route_id, g.route_direction, g.day_type, g.slot_tod, g.slot_hhmm, a.trip_headsign,
        a.scheduled_avg, a.actual_avg
    FROM profile_grid g
    LEFT JOIN slot_avgs a
      ON a.route_id = g.route_id AND a.route_direction = g.route_direction
     AND a.day_type = g.day_type AND a.slot_tod = g.slot_tod
)
