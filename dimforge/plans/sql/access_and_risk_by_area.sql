-- needs: sfact, hfact, hdim
SELECT date_dim_id, level, area, CAST(sum(population) AS BIGINT) AS population, CAST(sum(hospitals) AS BIGINT) AS hospitals,
  CAST((2 * CAST(sum(hospitals) FILTER (WHERE population > 0) AS HUGEINT) * 10000000 + sum(population) FILTER (WHERE population > 0))
       // (2 * sum(population) FILTER (WHERE population > 0)) / 100 AS DECIMAL(10,2)) AS hospitals_per_100k,
  CAST(coalesce(sum(scored), 0) AS BIGINT) AS scored_hospitals, CAST(coalesce(sum(high), 0) AS BIGINT) AS high_risk_hospitals,
  CAST((2 * sum(risk) + sum(scored)) // (2 * sum(scored)) / 100 AS DECIMAL(6,2)) AS avg_risk
FROM (
  SELECT s.*, r.scored, r.high, r.risk, unnest(['state', 'region', 'nation']) AS level,
    unnest([s.state_code, s.census_region, 'US']) AS area
  FROM (SELECT f.date_dim_id, d.state_code, d.census_region, d.population, sum(f.hospital_count) AS hospitals
        FROM sfact f JOIN sdim d USING (state_dim_id) GROUP BY ALL) s
  LEFT JOIN (SELECT f.date_dim_id, h.state_code, count(*) AS scored, count(*) FILTER (WHERE f.high_risk_area = 1) AS high,
               CAST(sum(f.risk_access_index * 100) AS HUGEINT) AS risk
             FROM hfact f JOIN hdim h USING (hospital_dim_id) GROUP BY ALL) r USING (date_dim_id, state_code)
)
GROUP BY date_dim_id, level, area
