-- needs: hfact, cdim
SELECT date_dim_id, poverty_band, counties, avg_income, hospitals, pct_high_or_very_high_risk, avg_risk,
  CAST(avg_risk - lag(avg_risk) OVER (PARTITION BY poverty_band ORDER BY date_dim_id) AS DECIMAL(7,2)) AS avg_risk_change
FROM (
  SELECT d.date_dim_id, b.poverty_band, count(versions) AS counties,
    CAST((2 * sum(income) + count(income)) // (2 * count(income)) / 100 AS DECIMAL(14,2)) AS avg_income,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS hospitals,
    CAST((2 * sum(high) * 1000 + sum(n)) // (2 * sum(n)) / 10 AS DECIMAL(5,1)) AS pct_high_or_very_high_risk,
    CAST((2 * sum(risk) + sum(n)) // (2 * sum(n)) / 100 AS DECIMAL(6,2)) AS avg_risk
  FROM (SELECT DISTINCT date_dim_id FROM hfact) d
  CROSS JOIN (VALUES ('High'), ('Medium'), ('Low')) b(poverty_band)
  LEFT JOIN (SELECT county_dim_id AS versions, scd2_start_date, scd2_end_date,
               CAST(median_household_income * 100 AS HUGEINT) AS income,
               CASE WHEN poverty_rate >= 20 THEN 'High' WHEN poverty_rate >= 10 THEN 'Medium' ELSE 'Low' END AS poverty_band
             FROM cdim) c
    ON c.poverty_band = b.poverty_band
      AND strptime(CAST(d.date_dim_id AS VARCHAR), '%Y%m%d') BETWEEN scd2_start_date AND scd2_end_date
  LEFT JOIN (SELECT date_dim_id, county_dim_id AS versions, count(*) AS n,
               count(*) FILTER (WHERE risk_access_index >= 4) AS high, CAST(sum(risk_access_index * 100) AS HUGEINT) AS risk
             FROM hfact GROUP BY ALL) f USING (date_dim_id, versions)
  GROUP BY d.date_dim_id, b.poverty_band
)
QUALIFY counties > 0
