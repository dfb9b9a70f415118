-- needs: visits_base
WITH ranked AS (
    SELECT route_id, schedule_deviation AS d,
        row_number() OVER (PARTITION BY route_id ORDER BY schedule_deviation) AS rn,
        count(*) OVER (PARTITION BY route_id) AS n
    FROM stop_visits
    WHERE schedule_deviation IS NOT NULL
)
SELECT route_id, max(n) AS visits,
    CAST(max(CASE WHEN rn = (n * 50 + 99) // 100 THEN d END) AS INTEGER) AS p50,
    CAST(max(CASE WHEN rn = (n * 90 + 99) // 100 THEN d END) AS INTEGER) AS p90,
    CAST(max(CASE WHEN rn = (n * 95 + 99) // 100 THEN d END) AS INTEGER) AS p95
FROM ranked
GROUP BY route_id
