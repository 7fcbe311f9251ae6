-- needs: sfact
, rollup AS (
  SELECT f.date_dim_id, s.state_code,
    CAST(CASE WHEN s.population > 0 THEN ((2 * sum(f.hospital_count) * 10000000 + s.population) // (2 * s.population)) / 100 END AS DECIMAL(10,2)) AS hospitals_per_100k
  FROM sfact f JOIN sdim s USING (state_dim_id)
  GROUP BY f.date_dim_id, s.state_code, s.population)
SELECT state_code, date_dim_id, hospitals_per_100k, change_from_previous,
  CASE WHEN change_from_previous > 0 THEN 'up' WHEN change_from_previous < 0 THEN 'down'
       WHEN change_from_previous = 0 THEN 'same' END AS direction
FROM (SELECT *, CAST(hospitals_per_100k - lag(hospitals_per_100k) OVER (PARTITION BY state_code ORDER BY date_dim_id) AS DECIMAL(11,2)) AS change_from_previous
      FROM rollup)
