-- needs: hl
SELECT state_code, rating, hospitals,
  CAST(hospitals AS DOUBLE) / sum(hospitals) OVER (PARTITION BY state_code) AS share
FROM (SELECT state_code,
        CASE WHEN regexp_full_match(hospital_overall_rating, '[0-9]+') THEN TRY_CAST(hospital_overall_rating AS INTEGER) END AS rating,
        count(*) AS hospitals
      FROM hl WHERE batch_date = (SELECT max(batch_date) FROM hl)
      GROUP BY ALL)
