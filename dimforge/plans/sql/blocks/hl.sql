-- needs: hscrub
hl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, batch_date ORDER BY loaded_at DESC,
      facility_name DESC NULLS LAST, address DESC NULLS LAST, city_town DESC NULLS LAST, state_code DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, hospital_type DESC NULLS LAST, hospital_ownership DESC NULLS LAST, hospital_overall_rating DESC NULLS LAST, emergency_flag DESC NULLS LAST, birthing_friendly_flag DESC NULLS LAST, ownership_group DESC NULLS LAST, hospital_type_normalized DESC NULLS LAST, record_hash DESC NULLS LAST) AS rn
    FROM hscrub WHERE status = 'clean')
  WHERE rn = 1
)
