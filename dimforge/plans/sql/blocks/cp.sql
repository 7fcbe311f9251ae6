-- needs: cd
cp AS (
  SELECT batch_date, fips_code, state_code, county_name,
    max(CASE WHEN attribute = 'Median_HH_Inc_ACS' AND value <> '' THEN value END) AS median_household_income,
    max(CASE WHEN attribute = 'Poverty_Rate_ACS' AND value <> '' THEN value END) AS poverty_rate,
    max(CASE WHEN attribute = 'Poverty_Rate_0_17_ACS' AND value <> '' THEN value END) AS poverty_rate_0_17,
    max(CASE WHEN attribute = 'Deep_Pov_All' AND value <> '' THEN value END) AS deep_poverty_rate
  FROM cd
  GROUP BY batch_date, fips_code, state_code, county_name
)
