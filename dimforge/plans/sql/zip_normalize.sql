SELECT facility_id, batch_date, zip_code,
  CASE WHEN regexp_full_match(zip_code, '[0-9]{5,}') THEN substr(trim(zip_code), 1, 5) ELSE zip_code END AS zip_normalized
FROM hospital_feed
