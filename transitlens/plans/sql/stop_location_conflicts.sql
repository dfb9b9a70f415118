WITH per_stop AS (
    SELECT stop_id, count(*) AS rows, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
        count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS unlocated
    FROM stop_places GROUP BY stop_id
),
pts AS (SELECT DISTINCT stop_id, latitude, longitude FROM stop_places WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
spread AS (
    SELECT a.stop_id, count(DISTINCT (a.latitude, a.longitude)) AS distinct_locations,
        max(2 * 6371000.0 * asin(least(1.0, sqrt(
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS max_offset_m
    FROM pts a JOIN pts b ON a.stop_id = b.stop_id
    GROUP BY a.stop_id
)
SELECT p.stop_id, p.rows, coalesce(s.distinct_locations, 0) AS distinct_locations, p.min_latitude, p.max_latitude,
    s.max_offset_m
FROM per_stop p LEFT JOIN spread s ON s.stop_id = p.stop_id
WHERE p.rows > 1 OR p.unlocated > 0
