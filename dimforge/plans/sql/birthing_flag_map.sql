SELECT h.facility_id, h.batch_date,
  h.meets_criteria_for_birthing_friendly_designation AS birthing_friendly_designation,
  m.standardized_flag AS birthing_friendly_flag,
  h.meets_criteria_for_birthing_friendly_designation IS NULL OR coalesce(m.standardized_flag IN (0, 1), false) AS valid
FROM hospital_feed h LEFT JOIN birthing_friendly_map m
  ON m.source_value = h.meets_criteria_for_birthing_friendly_designation
