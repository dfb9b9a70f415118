WITH places AS (
  SELECT DISTINCT stop_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stop_places
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    min(2 * 6371000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS distance_m
  FROM places a JOIN places b ON a.stop_id <> b.stop_id GROUP BY ALL)
SELECT *, distance_m / 1.2 AS walk_sec FROM pairs WHERE distance_m <= 400
