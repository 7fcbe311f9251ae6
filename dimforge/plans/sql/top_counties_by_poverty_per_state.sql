-- needs: cdim
SELECT state_code, CAST(rank AS INTEGER) AS rank, fips_code, county_name, poverty_rate, median_household_income
FROM (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY poverty_rate DESC NULLS LAST,
        TRY_CAST(fips_code AS DECIMAL(38,0)) NULLS LAST, fips_code) AS rank
      FROM cdim WHERE current_flag = 'Y')
WHERE rank <= 5
