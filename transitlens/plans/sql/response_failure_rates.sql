-- needs: responses_base
SELECT stop_id, count(*) AS requests,
    count(*) FILTER (WHERE readable AND data_json IS NOT NULL AND json_type(data_json) <> 'NULL'
                     AND coalesce(json_array_length(json_extract(data_json, '$.entry.arrivalsAndDepartures')), 0) > 0) AS ok,
    count(*) FILTER (WHERE readable AND data_json IS NOT NULL AND json_type(data_json) <> 'NULL'
                     AND coalesce(json_array_length(json_extract(data_json, '$.entry.arrivalsAndDepartures')), 0) = 0) AS empty,
    count(*) FILTER (WHERE readable AND (data_json IS NULL OR json_type(data_json) = 'NULL')) AS no_data,
    count(*) FILTER (WHERE NOT readable) AS unreadable,
    count(*) FILTER (WHERE http_status = 404) AS status_404,
    count(*) FILTER (WHERE http_status = 503) AS status_503
FROM parsed
GROUP BY stop_id
