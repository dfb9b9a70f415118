-- Suggested departures by correlated top-1 lookups in the timetable.
timetable AS (
    SELECT DISTINCT route_id, route_direction, day_type,
        CAST(hour(scheduled_start) * 3600 + minute(scheduled_start) * 60 + second(scheduled_start) AS INTEGER) AS start_tod
    FROM route_trips
),
leave_by AS (
    SELECT p.*,
        CASE WHEN round(actual_avg) <> 0
             THEN CAST((((slot_tod - 60 * CAST(round(actual_avg) AS BIGINT)) % 86400) + 86400) % 86400 AS INTEGER)
        END AS depart_by_tod,
        CASE WHEN day_type = 'Sunday' THEN 'Saturday' ELSE 'Weekday' END AS prev_day_type
    FROM travel_time_profile p
),
flagged AS (
    SELECT l.*, CASE WHEN depart_by_tod > slot_tod THEN 1 ELSE 0 END AS grab
    FROM leave_by l
),
searched AS (
    SELECT f.*,
        CASE WHEN round(scheduled_avg) = 0 THEN NULL ELSE (
            SELECT max(tt.start_tod) FROM timetable tt
            WHERE tt.route_id = f.route_id AND tt.route_direction = f.route_direction
              AND tt.day_type = CASE WHEN f.grab = 1 THEN f.prev_day_type ELSE f.day_type END
              AND tt.start_tod <= f.depart_by_tod) END AS found_tod
    FROM flagged f
),
with_fallback AS (
    SELECT s.*,
        CASE WHEN found_tod IS NULL AND (grab = 0 OR day_type = 'Weekday') THEN 1 ELSE 0 END AS used_fallback,
        CASE WHEN slot_hhmm <= 100 THEN (
                SELECT max(tt.start_tod) FROM timetable tt
                WHERE tt.route_id = s.route_id AND tt.route_direction = s.route_direction
                  AND tt.day_type = s.prev_day_type AND tt.start_tod >= s.depart_by_tod)
             ELSE (
                SELECT max(tt.start_tod) FROM timetable tt
                WHERE tt.route_id = s.route_id AND tt.route_direction = s.route_direction
                  AND tt.day_type = s.prev_day_type AND tt.start_tod <= s.depart_by_tod) END AS fallback_tod
    FROM searched s
),
suggest_departures AS (
    SELECT route_id, route_direction, day_type, slot_tod, slot_hhmm, trip_headsign, scheduled_avg, actual_avg,
        depart_by_tod, grab,
        CAST(CASE WHEN used_fallback = 1 THEN fallback_tod ELSE found_tod END AS INTEGER) AS suggested_tod,
        used_fallback
    FROM (
        SELECT w.*, row_number() OVER (
            PARTITION BY route_id, route_direction, day_type, slot_tod, depart_by_tod
            ORDER BY trip_headsign ASC NULLS LAST) AS rn
        FROM with_fallback w) x
    WHERE rn = 1
)
