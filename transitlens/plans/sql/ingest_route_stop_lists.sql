SELECT response_id, route_id, CAST(generate_subscripts(data.entry.stopIds, 1) AS INTEGER) AS list_position,
    unnest(data.entry.stopIds) AS stop_id
FROM route_stop_lists
