-- needs: responses_base
SELECT 'agency_stop_mentions' AS measure, CAST(coalesce(sum(len(data.list)), 0) AS BIGINT) AS row_count FROM agency_stop_lists
UNION ALL SELECT 'route_stop_mentions', CAST(coalesce(sum(len(data.entry.stopIds)), 0) AS BIGINT) FROM route_stop_lists
UNION ALL SELECT 'responses', count(*) FROM arrival_responses
UNION ALL SELECT 'readable_responses', count(*) FROM arrival_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.data')) NOT IN ('NULL')
UNION ALL SELECT 'response_records',
    CAST(coalesce(sum(coalesce(json_array_length(json_extract(body, '$.data.entry.arrivalsAndDepartures')), 0)), 0) AS BIGINT)
    FROM arrival_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.data')) NOT IN ('NULL')
UNION ALL SELECT 'polls', count(*) FROM arrival_polls
