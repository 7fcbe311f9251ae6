-- needs: bd
sref AS (
  SELECT DISTINCT s.batch_date, c.state_code, c.state_name, c.census_region, c.population
  FROM (SELECT bd.batch_date, max(e.effective_date) AS eff
        FROM bd JOIN (SELECT DISTINCT effective_date FROM state_codes) e
          ON e.effective_date <= bd.batch_date
        GROUP BY bd.batch_date) s
  JOIN state_codes c ON c.effective_date = s.eff
)
