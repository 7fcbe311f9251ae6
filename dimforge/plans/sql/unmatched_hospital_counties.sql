-- needs: hst, cat
, keys AS (SELECT DISTINCT as_of_date, lower(county_name) AS cl, state_code FROM cat)
SELECT s.batch_date, s.state_code, count(*) AS hospitals,
  count(*) FILTER (WHERE k.cl IS NULL) AS unmatched,
  CAST(count(*) FILTER (WHERE k.cl IS NULL) AS DOUBLE) / count(*) AS unmatched_share
FROM hst s LEFT JOIN keys k ON k.as_of_date = s.batch_date AND k.cl = lower(s.county_name)
  AND k.state_code = s.state_code
GROUP BY s.batch_date, s.state_code
