-- needs: sfact
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN s.population > 0 THEN CAST(t.k AS DOUBLE) / s.population END ASC NULLS LAST, s.state_code) AS INTEGER) AS rank,
  s.state_code, t.k AS birthing_hospitals, s.population,
  CAST(CASE WHEN s.population > 0 THEN ((2 * t.k * 10000000 + s.population) // (2 * s.population)) / 100 END AS DECIMAL(10,2)) AS rate
FROM (SELECT state_dim_id, CAST(sum(births) AS BIGINT) AS k FROM sfact
      WHERE date_dim_id = (SELECT max(date_dim_id) FROM sfact) GROUP BY state_dim_id) t
JOIN sdim s USING (state_dim_id)
