SELECT 'hospital' AS feed, batch_date, count(*) AS lines,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_feed) d WHERE d.batch_date = t.batch_date) AS distinct_lines,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_feed) d WHERE d.batch_date = t.batch_date) AS duplicate_lines,
  count(*) FILTER (WHERE loaded_at > first_at) AS resent_lines
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY facility_id, facility_name, address, city_town, state, zip_code, county_parish, telephone_number, hospital_type, hospital_ownership, emergency_services, meets_criteria_for_birthing_friendly_designation, hospital_overall_rating, hospital_overall_rating_footnote, mort_group_measure_count, count_of_facility_mort_measures, count_of_mort_measures_better, count_of_mort_measures_no_different, count_of_mort_measures_worse, mort_group_footnote, safety_group_measure_count, count_of_facility_safety_measures, count_of_safety_measures_better, count_of_safety_measures_no_different, count_of_safety_measures_worse, safety_group_footnote, readm_group_measure_count, count_of_facility_readm_measures, count_of_readm_measures_better, count_of_readm_measures_no_different, count_of_readm_measures_worse, readm_group_footnote, pt_exp_group_measure_count, count_of_facility_pt_exp_measures, pt_exp_group_footnote, te_group_measure_count, count_of_facility_te_measures, te_group_footnote, source_file, batch_date) AS first_at FROM hospital_feed) t
GROUP BY batch_date
UNION ALL
SELECT 'county' AS feed, batch_date, count(*) AS lines,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM county_feed) d WHERE d.batch_date = t.batch_date) AS distinct_lines,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_feed) d WHERE d.batch_date = t.batch_date) AS duplicate_lines,
  count(*) FILTER (WHERE loaded_at > first_at) AS resent_lines
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY fips, state, county, attribute, value, source_file, batch_date) AS first_at FROM county_feed) t
GROUP BY batch_date
