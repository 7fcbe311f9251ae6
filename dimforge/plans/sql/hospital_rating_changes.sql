-- needs: hst
SELECT facility_id, batch_date, emergency_flag_2024 AS prior_emergency, emergency_flag_2025 AS new_emergency,
  birthing_friendly_flag_2024 AS prior_birthing, birthing_friendly_flag_2025 AS new_birthing,
  overall_rating_2024 AS prior_rating, overall_rating_2025 AS new_rating
FROM hst WHERE changed
