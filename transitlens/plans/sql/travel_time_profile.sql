-- needs: visits_base, trips_base, profile_base
SELECT * FROM travel_time_profile
