-- needs: cdim, hdim, spres, tdim, hfact, sfact
, checks AS (
  SELECT 'county_key_unique' AS check_name, count(*) - count(DISTINCT county_dim_id) AS violations FROM cdim
  UNION ALL SELECT 'county_one_current',
    (SELECT count(*) FROM (SELECT fips_code FROM cdim WHERE current_flag = 'Y' GROUP BY fips_code HAVING count(*) > 1))
  UNION ALL SELECT 'county_ranges_disjoint',
    (SELECT count(*) FROM cdim a JOIN cdim b ON a.fips_code = b.fips_code AND a.county_dim_id < b.county_dim_id
       AND a.scd2_end_date >= a.scd2_start_date AND b.scd2_end_date >= b.scd2_start_date
       AND a.scd2_start_date <= b.scd2_end_date AND b.scd2_start_date <= a.scd2_end_date)
  UNION ALL SELECT 'hospital_facility_unique', (SELECT count(*) - count(DISTINCT facility_id) FROM hdim)
  UNION ALL SELECT 'state_code_unique', (SELECT count(*) - count(DISTINCT state_code) FROM sdim)
  UNION ALL SELECT 'hospital_fact_key_unique',
    (SELECT count(*) - count(DISTINCT (date_dim_id, hospital_dim_id, hospital_type_dim_id)) FROM hfact)
  UNION ALL SELECT 'hospital_fact_references',
    (SELECT count(*) FROM hfact f WHERE f.hospital_dim_id NOT IN (SELECT hospital_dim_id FROM hdim)
       OR f.county_dim_id NOT IN (SELECT county_dim_id FROM cdim)
       OR f.hospital_type_dim_id NOT IN (SELECT hospital_type_dim_id FROM tdim))
  UNION ALL SELECT 'hospital_fact_risk_range',
    (SELECT count(*) FROM hfact WHERE risk_access_index < 1 OR risk_access_index > 10)
  UNION ALL SELECT 'state_fact_key_unique',
    (SELECT count(*) - count(DISTINCT (date_dim_id, state_dim_id, hospital_ownership_dim_id)) FROM sfact)
  UNION ALL SELECT 'state_fact_not_null',
    (SELECT count(*) FROM sfact WHERE date_dim_id IS NULL OR state_dim_id IS NULL OR hospital_ownership_dim_id IS NULL)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
