-- needs: hfact, cdim
SELECT c.county_dim_id, c.county_name, c.state_code, c.median_household_income, c.poverty_band,
  count(*) AS hospitals_in_county,
  CAST(((2 * CAST(sum(f.risk_access_index * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) / 1000000 AS DECIMAL(12,6)) AS avg_county_risk
FROM hfact f JOIN cdim c USING (county_dim_id)
GROUP BY c.county_dim_id, c.county_name, c.state_code, c.median_household_income, c.poverty_band
