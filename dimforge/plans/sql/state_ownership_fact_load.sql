-- needs: sfact
SELECT date_dim_id, state_dim_id, hospital_ownership_dim_id, hospital_count, hospitals_per_100k,
  safe_birthing_places_per_100k, emergency_hospital_access_per_100k, average_hospital_rating
FROM sfact
