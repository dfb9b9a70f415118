-- needs: visits_base, headways_base
SELECT * FROM headway_pairs
WHERE scheduled_headway_sec > 0 AND actual_headway_sec < 0.25 * scheduled_headway_sec
