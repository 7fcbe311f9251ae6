-- needs: spres, hst, hl, odim, bd
sat AS (
  SELECT b.batch_date AS as_of_date, k.state_dim_id, p.state_code, p.population
  FROM spres p JOIN skeys k USING (state_code)
  JOIN bd b ON b.batch_date >= p.batch_date AND (p.next_batch_date IS NULL OR b.batch_date < p.next_batch_date)
  WHERE b.batch_date IN (SELECT batch_date FROM hospital_feed)
),
fat AS (
  SELECT b.batch_date AS as_of_date, s.facility_id, s.state_code, s.emergency_flag_2025 AS e,
    s.birthing_friendly_flag_2025 AS bb, s.overall_rating_2025 AS r
  FROM hst s JOIN bd b ON b.batch_date >= s.batch_date
    AND (s.next_batch_date IS NULL OR b.batch_date < s.next_batch_date)
),
srows AS (
  SELECT a.as_of_date, a.state_dim_id, a.population, f.facility_id, f.e, f.bb, f.r,
    l.ownership_group, l.hospital_ownership
  FROM sat a
  LEFT JOIN fat f ON f.as_of_date = a.as_of_date AND f.state_code = a.state_code
  LEFT JOIN hl l ON l.facility_id = f.facility_id AND l.batch_date = a.as_of_date
),
scounts AS (
  SELECT s.as_of_date, CAST(strftime(s.as_of_date, '%Y%m%d') AS INTEGER) AS date_dim_id,
    s.state_dim_id,
    coalesce(CASE WHEN o.first_batch_date <= s.as_of_date THEN o.hospital_ownership_dim_id END, -1) AS own_key,
    count(s.facility_id) AS n, count(*) FILTER (WHERE s.bb) AS births,
    count(*) FILTER (WHERE s.e) AS emerg, max(s.population) AS pop,
    sum(s.r) AS rsum, count(s.r) AS rcnt
  FROM srows s LEFT JOIN odim o ON o.ownership_group = s.ownership_group
  GROUP BY ALL
),
sfact AS (
  SELECT date_dim_id, state_dim_id, own_key AS hospital_ownership_dim_id,
    CAST(n AS INTEGER) AS hospital_count,
    CAST(CASE WHEN pop > 0 THEN ((2 * n * 10000000 + pop) // (2 * pop)) / 100 END AS DECIMAL(10,2)) AS hospitals_per_100k,
    CAST(CASE WHEN pop > 0 THEN ((2 * births * 10000000 + pop) // (2 * pop)) / 100 END AS DECIMAL(10,2)) AS safe_birthing_places_per_100k,
    CAST(CASE WHEN pop > 0 THEN ((2 * emerg * 10000000 + pop) // (2 * pop)) / 100 END AS DECIMAL(10,2)) AS emergency_hospital_access_per_100k,
    CAST(CASE WHEN rcnt > 0 THEN ((2 * rsum * 100 + rcnt) // (2 * rcnt)) / 100 END AS DECIMAL(10,2)) AS average_hospital_rating,
    n, births, emerg, pop
  FROM scounts
)
