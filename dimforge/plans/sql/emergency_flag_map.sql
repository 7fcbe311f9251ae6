SELECT h.facility_id, h.batch_date, h.emergency_services, m.standardized_flag AS emergency_flag,
  coalesce(m.standardized_flag IN (0, 1), false) AS valid
FROM hospital_feed h LEFT JOIN emergency_service_map m ON m.source_value = h.emergency_services
