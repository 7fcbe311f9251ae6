-- needs: cdim
SELECT poverty_band,
  CAST(((2 * CAST(sum(median_household_income * 100) AS HUGEINT) + count(median_household_income))
        // (2 * count(median_household_income))) / 100 AS DECIMAL(14,2)) AS avg_income,
  count(DISTINCT county_dim_id) AS counties_in_band
FROM cdim GROUP BY poverty_band
