-- needs: hl
SELECT batch_date, state_code, hospital_type_normalized, count(*) AS hospitals
FROM hl GROUP BY batch_date, state_code, hospital_type_normalized
