-- needs: cp
SELECT batch_date, fips_code, state_code, county_name,
  (median_household_income IS NULL OR regexp_full_match(median_household_income, '[+-]?[0-9]+(\.[0-9]+)?')) AND (poverty_rate IS NULL OR regexp_full_match(poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?')) AND (poverty_rate_0_17 IS NULL OR regexp_full_match(poverty_rate_0_17, '[+-]?[0-9]+(\.[0-9]+)?')) AND (deep_poverty_rate IS NULL OR regexp_full_match(deep_poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?')) AS passes
FROM cp
