-- needs: hscrub, cscrub
SELECT feed, batch_date, reason, rejected_rows, CAST(rejected_rows AS DOUBLE) / total AS share
FROM (
  SELECT 'hospital' AS feed, batch_date, reason, count(*) AS rejected_rows,
    sum(count(*)) OVER (PARTITION BY batch_date) AS total
  FROM hscrub GROUP BY batch_date, reason
  UNION ALL
  SELECT 'county', batch_date, reason, count(*), sum(count(*)) OVER (PARTITION BY batch_date)
  FROM cscrub GROUP BY batch_date, reason
) t
WHERE reason IS NOT NULL
