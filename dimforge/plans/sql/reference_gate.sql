-- needs: cp, sref
SELECT c.batch_date, c.fips_code, c.state_code, c.county_name, r.state_code IS NOT NULL AS passes
FROM cp c LEFT JOIN sref r ON r.batch_date = c.batch_date AND r.state_code = c.state_code
