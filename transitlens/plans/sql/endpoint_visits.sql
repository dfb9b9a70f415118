-- needs: visits_base, trips_base
SELECT * FROM endpoint_visits
