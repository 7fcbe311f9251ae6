-- needs: hfact, cdim
SELECT c.state_code, c.county_dim_id, c.fips_code, t.avg_risk,
  percent_rank() OVER (PARTITION BY c.state_code ORDER BY t.avg_risk) AS percent_rank
FROM (SELECT county_dim_id, CAST(sum(risk_access_index) AS DOUBLE) / count(*) AS avg_risk FROM hfact
      WHERE date_dim_id = (SELECT max(date_dim_id) FROM hfact) GROUP BY county_dim_id) t
JOIN cdim c USING (county_dim_id)
