-- needs: visits_base, trips_base, profile_base, departures_base
SELECT * FROM suggest_departures
