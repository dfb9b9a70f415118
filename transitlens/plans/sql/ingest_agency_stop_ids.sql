SELECT snapshot_id, CAST(generate_subscripts(data.list, 1) AS INTEGER) AS list_position, unnest(data.list) AS stop_id
FROM agency_stop_lists
