-- needs: cp, sref
cscrub AS (
  SELECT y.*,
    CASE WHEN y.reason IS NULL THEN 'clean' ELSE 'rejected' END AS status,
    CASE WHEN y.reason IS NULL THEN sha256(concat_ws('|', y.fips_code,
      CAST(CAST(round(TRY_CAST(y.median_household_income AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS VARCHAR),
      CAST(CAST(round(TRY_CAST(y.poverty_rate AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS VARCHAR),
      CAST(CAST(round(TRY_CAST(y.poverty_rate_0_17 AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS VARCHAR),
      CAST(CAST(round(TRY_CAST(y.deep_poverty_rate AS DECIMAL(38,10)), 4) AS DECIMAL(6,4)) AS VARCHAR)))
    END AS record_hash
  FROM (
    SELECT c.*, CASE
      WHEN NOT (coalesce(regexp_full_match(c.median_household_income, '[+-]?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(c.poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(c.poverty_rate_0_17, '[+-]?[0-9]+(\.[0-9]+)?'), false)
            AND coalesce(regexp_full_match(c.deep_poverty_rate, '[+-]?[0-9]+(\.[0-9]+)?'), false))
        THEN 'non-numeric value found in one or more numeric fields'
      WHEN r.state_code IS NULL THEN 'invalid state code'
      WHEN coalesce(abs(round(TRY_CAST(c.median_household_income AS DECIMAL(38,10)), 2)) >= 10000000000, true)
        OR coalesce(abs(round(TRY_CAST(c.poverty_rate AS DECIMAL(38,10)), 4)) >= 100, true)
        OR coalesce(abs(round(TRY_CAST(c.poverty_rate_0_17 AS DECIMAL(38,10)), 4)) >= 100, true)
        OR coalesce(abs(round(TRY_CAST(c.deep_poverty_rate AS DECIMAL(38,10)), 4)) >= 100, true)
        THEN 'numeric value out of range'
    END AS reason
    FROM cp c
    LEFT JOIN sref r ON r.batch_date = c.batch_date AND r.state_code = c.state_code
  ) y
)
