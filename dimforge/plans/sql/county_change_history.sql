-- needs: cdim
SELECT * FROM (
  SELECT fips_code, scd2_start_date,
    lag(scd2_start_date) OVER w AS previous_start_date,
    CAST(median_household_income - lag(median_household_income) OVER w AS DECIMAL(13,2)) AS income_change,
    CAST(poverty_rate - lag(poverty_rate) OVER w AS DECIMAL(7,4)) AS poverty_rate_change,
    CAST(poverty_rate_0_17 - lag(poverty_rate_0_17) OVER w AS DECIMAL(7,4)) AS poverty_rate_0_17_change,
    CAST(deep_poverty_rate - lag(deep_poverty_rate) OVER w AS DECIMAL(7,4)) AS deep_poverty_rate_change,
    CAST((CASE WHEN median_household_income IS DISTINCT FROM lag(median_household_income) OVER w THEN 1 ELSE 0 END)
       + (CASE WHEN poverty_rate IS DISTINCT FROM lag(poverty_rate) OVER w THEN 1 ELSE 0 END)
       + (CASE WHEN poverty_rate_0_17 IS DISTINCT FROM lag(poverty_rate_0_17) OVER w THEN 1 ELSE 0 END)
       + (CASE WHEN deep_poverty_rate IS DISTINCT FROM lag(deep_poverty_rate) OVER w THEN 1 ELSE 0 END) AS INTEGER) AS changed_measures
  FROM cdim WINDOW w AS (PARTITION BY fips_code ORDER BY scd2_start_date)
) WHERE previous_start_date IS NOT NULL
