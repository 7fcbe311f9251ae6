-- needs: hscrub, cscrub
, hn AS (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS nxt
         FROM (SELECT DISTINCT batch_date FROM hospital_feed)),
cn AS (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS nxt
       FROM (SELECT DISTINCT batch_date FROM county_feed)),
hread AS (SELECT f.batch_date, count(*) AS lines_read,
            count(*) FILTER (WHERE n.nxt IS NOT NULL AND f.loaded_at >= CAST(n.nxt AS TIMESTAMPTZ)) AS late_lines
          FROM hospital_feed f JOIN hn n USING (batch_date) GROUP BY f.batch_date),
cread AS (SELECT f.batch_date, count(*) AS lines_read,
            count(*) FILTER (WHERE n.nxt IS NOT NULL AND f.loaded_at >= CAST(n.nxt AS TIMESTAMPTZ)) AS late_lines
          FROM county_feed f JOIN cn n USING (batch_date) GROUP BY f.batch_date),
hs2 AS (SELECT batch_date, count(*) AS scrub_rows, count(*) FILTER (WHERE status = 'clean') AS clean_rows,
          count(*) FILTER (WHERE status = 'rejected') AS rejected_rows FROM hscrub GROUP BY batch_date),
cs2 AS (SELECT batch_date, count(*) AS scrub_rows, count(*) FILTER (WHERE status = 'clean') AS clean_rows,
          count(*) FILTER (WHERE status = 'rejected') AS rejected_rows FROM cscrub GROUP BY batch_date)
SELECT 'hospital' AS feed, r.batch_date, r.lines_read, r.late_lines, coalesce(s.scrub_rows, 0) AS scrub_rows,
  coalesce(s.clean_rows, 0) AS clean_rows, coalesce(s.rejected_rows, 0) AS rejected_rows
FROM hread r LEFT JOIN hs2 s USING (batch_date)
UNION ALL
SELECT 'county', r.batch_date, r.lines_read, r.late_lines, coalesce(s.scrub_rows, 0),
  coalesce(s.clean_rows, 0), coalesce(s.rejected_rows, 0)
FROM cread r LEFT JOIN cs2 s USING (batch_date)
