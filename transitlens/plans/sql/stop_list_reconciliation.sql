WITH polled AS (SELECT DISTINCT route_id, stop_id FROM arrival_polls),
listed AS (SELECT DISTINCT route_id, unnest(data.entry.stopIds) AS stop_id FROM route_stop_lists),
used AS (SELECT * FROM polled UNION SELECT * FROM listed),
located AS (SELECT DISTINCT stop_id FROM stop_places WHERE latitude IS NOT NULL)
SELECT route_id, stop_id, 'no_location' AS issue FROM used u
WHERE NOT EXISTS (SELECT 1 FROM located l WHERE l.stop_id = u.stop_id)
UNION
SELECT route_id, stop_id, 'never_polled' FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM polled p WHERE p.route_id = l.route_id AND p.stop_id IS NOT DISTINCT FROM l.stop_id)
UNION
SELECT route_id, stop_id, 'not_listed' FROM polled p
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.route_id = p.route_id AND l.stop_id IS NOT DISTINCT FROM p.stop_id)
