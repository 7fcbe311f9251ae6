-- needs: hl, sref
SELECT census_region, ownership_group, hospitals,
  CAST(hospitals AS DOUBLE) / sum(hospitals) OVER (PARTITION BY census_region) AS share
FROM (SELECT r.census_region, l.ownership_group, count(*) AS hospitals
      FROM hl l LEFT JOIN sref r ON r.batch_date = l.batch_date AND r.state_code = l.state_code
      WHERE l.batch_date = (SELECT max(batch_date) FROM hl)
      GROUP BY r.census_region, l.ownership_group)
