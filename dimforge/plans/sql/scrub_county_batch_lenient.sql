-- needs: cp
SELECT y.batch_date, y.fips_code, y.state_code, y.county_name, y.median_household_income,
  y.poverty_rate, y.poverty_rate_0_17, y.deep_poverty_rate,
  CASE WHEN y.reason IS NULL THEN 'clean' ELSE 'rejected' END AS status, y.reason,
  CASE WHEN y.reason IS NULL THEN sha256(concat_ws('|', y.median_household_income, y.poverty_rate,
    y.poverty_rate_0_17, y.deep_poverty_rate)) END AS record_hash
FROM (
  SELECT c.*, CASE
    WHEN (c.median_household_income IS NOT NULL AND NOT regexp_full_match(c.median_household_income, '[+-]?[0-9]+(\.[0-9]+)?'))
      OR (c.poverty_rate IS NOT NULL AND NOT regexp_full_match(c.poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'))
      OR (c.poverty_rate_0_17 IS NOT NULL AND NOT regexp_full_match(c.poverty_rate_0_17, '[+-]?[0-9]+(\.[0-9]+)?'))
      OR (c.deep_poverty_rate IS NOT NULL AND NOT regexp_full_match(c.deep_poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'))
      THEN 'non-numeric value found in one or more numeric fields'
    WHEN (c.median_household_income IS NOT NULL AND coalesce(abs(round(TRY_CAST(c.median_household_income AS DECIMAL(38,10)), 2)) >= 10000000000, true))
      OR (c.poverty_rate IS NOT NULL AND coalesce(abs(round(TRY_CAST(c.poverty_rate AS DECIMAL(38,10)), 4)) >= 100, true))
      OR (c.poverty_rate_0_17 IS NOT NULL AND coalesce(abs(round(TRY_CAST(c.poverty_rate_0_17 AS DECIMAL(38,10)), 4)) >= 100, true))
      OR (c.deep_poverty_rate IS NOT NULL AND coalesce(abs(round(TRY_CAST(c.deep_poverty_rate AS DECIMAL(38,10)), 4)) >= 100, true))
      THEN 'numeric value out of range'
  END AS reason
  FROM cp c
) y
