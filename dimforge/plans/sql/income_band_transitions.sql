-- needs: cdim
SELECT from_band, to_band, count(*) AS counties
FROM (SELECT fips_code, arg_min(income_band, scd2_start_date) AS from_band,
        max(CASE WHEN current_flag = 'Y' THEN income_band END) AS to_band
      FROM cdim GROUP BY fips_code)
GROUP BY from_band, to_band
