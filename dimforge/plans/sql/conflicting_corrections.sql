SELECT facility_id, batch_date, CAST(count(*) AS INTEGER) AS versions, max(last_at) AS winning_loaded_at,
  count(*) FILTER (WHERE last_at = top_at) >= 2 AS tie
FROM (SELECT *, max(last_at) OVER (PARTITION BY facility_id, batch_date) AS top_at
      FROM (SELECT facility_id, facility_name, address, city_town, state, zip_code, county_parish, telephone_number, hospital_type, hospital_ownership, emergency_services, meets_criteria_for_birthing_friendly_designation, hospital_overall_rating, hospital_overall_rating_footnote, mort_group_measure_count, count_of_facility_mort_measures, count_of_mort_measures_better, count_of_mort_measures_no_different, count_of_mort_measures_worse, mort_group_footnote, safety_group_measure_count, count_of_facility_safety_measures, count_of_safety_measures_better, count_of_safety_measures_no_different, count_of_safety_measures_worse, safety_group_footnote, readm_group_measure_count, count_of_facility_readm_measures, count_of_readm_measures_better, count_of_readm_measures_no_different, count_of_readm_measures_worse, readm_group_footnote, pt_exp_group_measure_count, count_of_facility_pt_exp_measures, pt_exp_group_footnote, te_group_measure_count, count_of_facility_te_measures, te_group_footnote, source_file, batch_date, max(loaded_at) AS last_at FROM hospital_feed GROUP BY ALL))
GROUP BY facility_id, batch_date
HAVING count(*) >= 2
