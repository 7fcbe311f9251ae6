-- needs: hst
hkeys AS (
  SELECT facility_id, row_number() OVER (ORDER BY first_batch_date, facility_id) AS hospital_dim_id
  FROM (SELECT DISTINCT facility_id, first_batch_date FROM hst)
),
hdim AS (
  SELECT k.hospital_dim_id, s.facility_id, s.hospital_name, s.address, s.city, s.state_code,
    s.zip_code, s.county_name, s.record_hash, s.emergency_flag_2025,
    s.birthing_friendly_flag_2025, s.overall_rating_2025, s.emergency_flag_2024,
    s.birthing_friendly_flag_2024, s.overall_rating_2024
  FROM hst s JOIN hkeys k USING (facility_id)
  WHERE s.next_batch_date IS NULL
)
