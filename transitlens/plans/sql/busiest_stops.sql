-- needs: visits_base
SELECT CAST(row_number() OVER (ORDER BY s.visits DESC, s.stop_id) AS INTEGER) AS rank,
    s.stop_id, s.visits, s.routes, p.stop_name
FROM (SELECT stop_id, count(*) AS visits, count(DISTINCT route_id) AS routes FROM stop_visits GROUP BY stop_id) s
LEFT JOIN one_place p ON p.stop_id = s.stop_id
ORDER BY s.visits DESC, s.stop_id
LIMIT 20
