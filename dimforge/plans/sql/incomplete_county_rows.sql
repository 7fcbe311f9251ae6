-- needs: cp
SELECT batch_date, measure, areas, missing FROM (
  SELECT batch_date, 'median_household_income' AS measure, count(*) AS areas, count(*) FILTER (WHERE median_household_income IS NULL) AS missing FROM cp GROUP BY batch_date
  UNION ALL SELECT batch_date, 'poverty_rate', count(*), count(*) FILTER (WHERE poverty_rate IS NULL) FROM cp GROUP BY batch_date
  UNION ALL SELECT batch_date, 'poverty_rate_0_17', count(*), count(*) FILTER (WHERE poverty_rate_0_17 IS NULL) FROM cp GROUP BY batch_date
  UNION ALL SELECT batch_date, 'deep_poverty_rate', count(*), count(*) FILTER (WHERE deep_poverty_rate IS NULL) FROM cp GROUP BY batch_date)
