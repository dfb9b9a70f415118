-- needs: visits_base, headways_base
SELECT route_id, stop_id, trip_headsign, count(*) AS pairs,
    count(*) FILTER (WHERE actual_headway_sec BETWEEN 0.5 * scheduled_headway_sec AND 1.5 * scheduled_headway_sec)
        / count(*) AS adherent_share,
    count(*) FILTER (WHERE actual_headway_sec < 0.5 * scheduled_headway_sec) / count(*) AS bunched_share,
    count(*) FILTER (WHERE actual_headway_sec > 1.5 * scheduled_headway_sec) / count(*) AS gapped_share
FROM headway_pairs
WHERE scheduled_headway_sec > 0
GROUP BY route_id, stop_id, trip_headsign
