-- needs: visits_base, trips_base
WITH runs AS (
    SELECT route_id, route_direction, day_type,
        CAST(floor((hour(scheduled_start) * 3600 + minute(scheduled_start) * 60 + second(scheduled_start)) / 1800)
             AS INTEGER) * 1800 AS start_slot_tod,
        scheduled_min, actual_min
    FROM route_trips
    WHERE actual_min IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY route_id, route_direction, day_type, start_slot_tod ORDER BY actual_min) AS rn,
        count(*) OVER (PARTITION BY route_id, route_direction, day_type, start_slot_tod) AS n
    FROM runs
),
per_slot AS (
    SELECT route_id, route_direction, day_type, start_slot_tod, max(n) AS runs,
        avg(scheduled_min) AS scheduled_mean_min, avg(actual_min) AS actual_mean_min,
        max(CASE WHEN rn = (n * 95 + 99) // 100 THEN actual_min END) AS p95_actual_min
    FROM ranked
    GROUP BY route_id, route_direction, day_type, start_slot_tod
)
SELECT route_id, route_direction, day_type, start_slot_tod, runs, scheduled_mean_min, actual_mean_min, p95_actual_min,
    CASE WHEN actual_mean_min > 0 THEN (p95_actual_min - actual_mean_min) / actual_mean_min END AS buffer_time_index,
    CASE WHEN scheduled_mean_min > 0 THEN p95_actual_min / scheduled_mean_min END AS planning_time_index
FROM per_slot
