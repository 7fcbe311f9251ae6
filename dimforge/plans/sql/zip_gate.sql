SELECT facility_id, batch_date, zip_code,
  CASE WHEN zip_code IS NULL THEN 'zip code is null'
       WHEN length(trim(zip_code)) <> 5 THEN 'zip code must be exactly 5 characters'
       WHEN NOT regexp_full_match(zip_code, '[0-9]{5}') THEN 'zip code must contain only digits' END AS zip_reason
FROM hospital_feed
