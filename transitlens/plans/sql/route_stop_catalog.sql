-- needs: visits_base
SELECT DISTINCT p.route_id, n.route, p.stop_id, p.stop_sequence, s.latitude, p.trip_headsign
FROM arrival_polls p
JOIN stop_places s ON s.stop_id = p.stop_id
LEFT JOIN one_route_name n ON n.route_id = p.route_id
