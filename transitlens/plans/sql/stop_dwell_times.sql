-- needs: visits_base
SELECT route_id, stop_id, count(*) AS visits,
    avg(date_diff('second', scheduled_arrival, scheduled_departure)) AS mean_scheduled_dwell_sec,
    avg(date_diff('second', predicted_arrival, predicted_departure)) AS mean_actual_dwell_sec,
    CASE WHEN count(predicted_departure - predicted_arrival) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE date_diff('second', predicted_arrival, predicted_departure)
                                          > date_diff('second', scheduled_arrival, scheduled_departure)) AS DOUBLE)
              / count(predicted_departure - predicted_arrival) END AS overrun_share
FROM stop_visits
GROUP BY route_id, stop_id
