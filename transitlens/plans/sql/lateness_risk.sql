-- needs: visits_base, trips_base, profile_base, departures_base, outcomes_base
WITH per_band AS (
    SELECT o.*, b.risk,
        CASE WHEN o.late = 1 AND NOT (
            CASE b.risk
                WHEN '(0-5)' THEN o.minutes_late > 0 AND o.minutes_late < 5
                WHEN '[5-10)' THEN (o.minutes_late > 0 AND o.minutes_late < 5) OR o.minutes_late >= 10
                ELSE o.minutes_late < 10 END) THEN 1 ELSE 0 END AS counted
    FROM departure_outcomes o, (VALUES ('(0-5)'), ('[5-10)'), ('10+')) b(risk)
)
SELECT route_id, route_direction, day_type, slot_tod, slot_hhmm, trip_headsign, scheduled_avg, actual_avg,
    depart_by_tod, suggested_tod, risk,
    CAST(sum(counted) AS BIGINT) AS total_lates,
    CAST(count(suggested_tod) AS BIGINT) AS total_data,
    CASE WHEN count(suggested_tod) = 0 THEN NULL
         ELSE CAST(sum(counted) AS DOUBLE) / CAST(count(suggested_tod) AS DOUBLE) END AS late_fraction
FROM per_band
GROUP BY route_id, route_direction, day_type, slot_tod, slot_hhmm, trip_headsign, scheduled_avg, actual_avg,
    depart_by_tod, suggested_tod, risk
