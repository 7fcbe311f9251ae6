hs AS (
  SELECT facility_id, facility_name, address, city_town, state AS state_code, zip_code,
         county_parish, telephone_number, hospital_type, hospital_ownership, emergency_services,
         meets_criteria_for_birthing_friendly_designation AS birthing_friendly_designation,
         hospital_overall_rating, source_file, batch_date, loaded_at, 0 AS processed_flag
  FROM hospital_feed
)
