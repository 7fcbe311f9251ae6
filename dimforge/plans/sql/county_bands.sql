-- needs: cdim
SELECT county_dim_id, fips_code, poverty_rate, median_household_income, deep_poverty_rate, poverty_band,
  CASE WHEN poverty_rate >= 20 THEN 'High' WHEN poverty_rate >= 10 THEN 'Medium' ELSE 'Low' END AS poverty_band_percent,
  income_band, deep_poverty_band
FROM cdim
