-- needs: cdim
SELECT fips_code, scd2_start_date, previous_income, median_household_income,
  CAST((median_household_income - previous_income) AS DOUBLE) / CAST(previous_income AS DOUBLE) AS relative_change
FROM (SELECT *, lag(median_household_income) OVER (PARTITION BY fips_code ORDER BY scd2_start_date) AS previous_income FROM cdim)
WHERE median_household_income IS NOT NULL AND previous_income IS NOT NULL AND previous_income > 0
  AND abs(median_household_income - previous_income) * 10 > previous_income
