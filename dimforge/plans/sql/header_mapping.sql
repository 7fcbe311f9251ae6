-- needs: hs
SELECT facility_id, facility_name, address, city_town, state_code, zip_code, county_parish,
  telephone_number, hospital_type, hospital_ownership, emergency_services,
  birthing_friendly_designation, hospital_overall_rating
FROM hs
