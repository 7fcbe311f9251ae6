-- needs: hl
ht AS (
  SELECT facility_id, batch_date, record_hash, facility_name, address, city_town, state_code,
    zip_code, county_parish,
    CASE emergency_flag WHEN 1 THEN true WHEN 0 THEN false END AS e,
    CASE birthing_friendly_flag WHEN 1 THEN true WHEN 0 THEN false END AS b,
    CASE WHEN regexp_full_match(hospital_overall_rating, '[0-9]+')
         THEN TRY_CAST(hospital_overall_rating AS INTEGER) END AS r,
    lag(record_hash) OVER (PARTITION BY facility_id ORDER BY batch_date) AS prev_hash,
    lead(batch_date) OVER (PARTITION BY facility_id ORDER BY batch_date) AS next_batch_date,
    min(batch_date) OVER (PARTITION BY facility_id) AS first_batch_date
  FROM hl
),
hruns AS (
  SELECT facility_id, batch_date AS run_start, e, b, r,
    lag(e) OVER w AS pe, lag(b) OVER w AS pb, lag(r) OVER w AS pr
  FROM ht WHERE prev_hash IS NULL OR prev_hash <> record_hash
  WINDOW w AS (PARTITION BY facility_id ORDER BY batch_date)
),
hst AS (
  SELECT t.facility_id, t.batch_date, t.next_batch_date, t.first_batch_date,
    f.facility_name AS hospital_name, f.address, f.city_town AS city, f.state_code, f.zip_code,
    f.county_parish AS county_name, t.record_hash,
    u.e AS emergency_flag_2025, u.b AS birthing_friendly_flag_2025, u.r AS overall_rating_2025,
    u.pe AS emergency_flag_2024, u.pb AS birthing_friendly_flag_2024, u.pr AS overall_rating_2024,
    (t.prev_hash IS NOT NULL AND t.prev_hash <> t.record_hash) AS changed
  FROM ht t
  JOIN ht f ON f.facility_id = t.facility_id AND f.batch_date = t.first_batch_date
  ASOF JOIN hruns u ON u.facility_id = t.facility_id AND t.batch_date >= u.run_start
)
