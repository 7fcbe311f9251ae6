-- needs: sfact
SELECT f.date_dim_id, s.state_code, CAST(sum(f.hospital_count) AS BIGINT) AS hospitals, s.population,
  CAST(CASE WHEN s.population > 0 THEN ((2 * sum(f.hospital_count) * 10000000 + s.population) // (2 * s.population)) / 100 END AS DECIMAL(10,2)) AS hospitals_per_100k
FROM sfact f JOIN sdim s USING (state_dim_id)
GROUP BY f.date_dim_id, s.state_code, s.population
