-- needs: cp
SELECT batch_date, fips_code, state_code, county_name,
  coalesce(regexp_full_match(median_household_income, '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(poverty_rate_0_17, '[+-]?[0-9]+(\.[0-9]+)?'), false) AND coalesce(regexp_full_match(deep_poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS passes
FROM cp
