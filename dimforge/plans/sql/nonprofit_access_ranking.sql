-- needs: sfact
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN s.population > 0 THEN CAST(f.hospital_count AS DOUBLE) / s.population END ASC NULLS LAST, s.state_code, f.date_dim_id) AS INTEGER) AS rank,
  f.date_dim_id, s.state_code, s.state_name, f.hospital_count AS non_profit_hospital_count, s.population,
  CAST(CASE WHEN s.population > 0 THEN ((2 * f.hospital_count * 10000000 + s.population) // (2 * s.population)) / 100 END AS DECIMAL(10,2)) AS non_profit_hospitals_per_100k
FROM sfact f JOIN sdim s USING (state_dim_id)
WHERE f.hospital_ownership_dim_id IN (SELECT hospital_ownership_dim_id FROM odim WHERE ownership_group = 'NON_PROFIT')
