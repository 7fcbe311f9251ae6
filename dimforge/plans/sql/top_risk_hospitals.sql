-- needs: hfact, cdim
, ranks AS (
  SELECT *, row_number() OVER (ORDER BY risk_access_index DESC, hospital_dim_id, date_dim_id, hospital_type_dim_id) AS overall_rank,
    row_number() OVER (PARTITION BY county_dim_id ORDER BY risk_access_index DESC, hospital_dim_id, date_dim_id, hospital_type_dim_id) AS county_rank
  FROM hfact),
stats AS (
  SELECT c.county_dim_id, c.county_name, c.state_code, c.median_household_income, c.poverty_band,
    count(*) AS hospitals_in_county,
    CAST(((2 * CAST(sum(f.risk_access_index * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) / 1000000 AS DECIMAL(12,6)) AS avg_county_risk
  FROM hfact f JOIN cdim c USING (county_dim_id)
  GROUP BY c.county_dim_id, c.county_name, c.state_code, c.median_household_income, c.poverty_band),
bands AS (
  SELECT poverty_band,
    CAST(((2 * CAST(sum(median_household_income * 100) AS HUGEINT) + count(median_household_income))
          // (2 * count(median_household_income))) / 100 AS DECIMAL(14,2)) AS avg_income
  FROM cdim GROUP BY poverty_band)
SELECT r.overall_rank AS risk_rank, r.county_rank AS risk_rank_in_county, r.hospital_dim_id,
  r.risk_access_index, s.county_name, s.state_code, s.hospitals_in_county, s.avg_county_risk,
  s.median_household_income, s.poverty_band, b.avg_income,
  CAST(s.median_household_income - b.avg_income AS DECIMAL(15,2)) AS income_vs_band_avg
FROM ranks r JOIN stats s USING (county_dim_id) JOIN bands b USING (poverty_band)
WHERE r.overall_rank <= 50
ORDER BY risk_rank
