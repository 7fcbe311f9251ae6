-- needs: cdim
SELECT state_code, lower(county_name) AS county_name_lower,
  CAST(count(DISTINCT fips_code) AS INTEGER) AS fips_count,
  list_sort(list(DISTINCT fips_code)) AS fips_codes
FROM cdim WHERE current_flag = 'Y' AND county_name IS NOT NULL
GROUP BY state_code, lower(county_name)
HAVING count(DISTINCT fips_code) >= 2
