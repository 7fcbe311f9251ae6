SELECT 'hospital' AS feed, f.batch_date, count(*) AS lines,
  count(*) FILTER (WHERE n.nxt IS NOT NULL AND f.loaded_at >= CAST(n.nxt AS TIMESTAMPTZ)) AS late_lines,
  CAST(max(floor(epoch(f.loaded_at - CAST(f.batch_date AS TIMESTAMPTZ)) / 86400)) AS INTEGER) AS max_delay_days,
  CAST(quantile_disc(floor(epoch(f.loaded_at - CAST(f.batch_date AS TIMESTAMPTZ)) / 86400), 0.5) AS INTEGER) AS median_delay_days
FROM hospital_feed f JOIN (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS nxt
                     FROM (SELECT DISTINCT batch_date FROM hospital_feed)) n USING (batch_date)
GROUP BY f.batch_date
UNION ALL
SELECT 'county' AS feed, f.batch_date, count(*) AS lines,
  count(*) FILTER (WHERE n.nxt IS NOT NULL AND f.loaded_at >= CAST(n.nxt AS TIMESTAMPTZ)) AS late_lines,
  CAST(max(floor(epoch(f.loaded_at - CAST(f.batch_date AS TIMESTAMPTZ)) / 86400)) AS INTEGER) AS max_delay_days,
  CAST(quantile_disc(floor(epoch(f.loaded_at - CAST(f.batch_date AS TIMESTAMPTZ)) / 86400), 0.5) AS INTEGER) AS median_delay_days
FROM county_feed f JOIN (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS nxt
                     FROM (SELECT DISTINCT batch_date FROM county_feed)) n USING (batch_date)
GROUP BY f.batch_date
