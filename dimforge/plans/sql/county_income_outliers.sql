-- needs: cdim
SELECT fips_code, state_code, median_household_income, state_mean,
  (CAST(median_household_income AS DOUBLE) - state_mean) / sd AS z_score
FROM (SELECT *, avg(CAST(median_household_income AS DOUBLE)) OVER (PARTITION BY state_code) AS state_mean,
        stddev_pop(CAST(median_household_income AS DOUBLE)) OVER (PARTITION BY state_code) AS sd
      FROM cdim WHERE current_flag = 'Y' AND median_household_income IS NOT NULL)
WHERE sd > 0 AND abs(CAST(median_household_income AS DOUBLE) - state_mean) > 3 * sd
