-- needs: hscrub
SELECT facility_id, batch_date, loaded_at, facility_name, address, city_town, state_code, zip_code,
  county_parish, hospital_type, hospital_ownership, hospital_overall_rating, status, reason,
  emergency_flag, birthing_friendly_flag, ownership_group, hospital_type_normalized, record_hash
FROM hscrub
