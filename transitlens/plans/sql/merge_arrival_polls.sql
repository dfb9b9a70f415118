-- needs: visits_base
SELECT * FROM stop_visits
