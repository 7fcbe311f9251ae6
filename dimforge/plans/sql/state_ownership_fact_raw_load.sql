-- needs: sfact
SELECT CAST(strftime(as_of_date, '%Y%m%d') AS INTEGER) AS date_dim_id, state_dim_id,
  hospital_ownership AS raw_ownership_label, CAST(count(facility_id) AS INTEGER) AS hospital_count,
  CAST(CASE WHEN max(population) > 0 THEN ((2 * count(facility_id) * 10000000 + max(population)) // (2 * max(population))) / 100 END AS DECIMAL(10,2)) AS hospitals_per_100k,
  CAST(CASE WHEN max(population) > 0 THEN ((2 * count(*) FILTER (WHERE bb) * 10000000 + max(population)) // (2 * max(population))) / 100 END AS DECIMAL(10,2)) AS safe_birthing_places_per_100k,
  CAST(CASE WHEN max(population) > 0 THEN ((2 * count(*) FILTER (WHERE e) * 10000000 + max(population)) // (2 * max(population))) / 100 END AS DECIMAL(10,2)) AS emergency_hospital_access_per_100k,
  CAST(NULL AS DECIMAL(10,2)) AS average_hospital_rating
FROM srows GROUP BY as_of_date, state_dim_id, hospital_ownership
