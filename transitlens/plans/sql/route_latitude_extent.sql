SELECT p.route_id, min(s.latitude) AS start_lat, max(s.latitude) AS end_lat
FROM arrival_polls p JOIN stop_places s ON s.stop_id = p.stop_id
GROUP BY p.route_id
