-- needs: visits_base, segments_base
WITH RECURSIVE edges AS (
    SELECT DISTINCT from_stop_id AS a, to_stop_id AS b FROM segment_pairs
    UNION SELECT DISTINCT to_stop_id, from_stop_id FROM segment_pairs
),
reach(stop_id, other) USING KEY (stop_id, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.stop_id, e.b FROM reach r JOIN edges e ON e.a = r.other
),
labels AS (SELECT stop_id, min(other) AS component FROM reach GROUP BY stop_id)
SELECT stop_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
