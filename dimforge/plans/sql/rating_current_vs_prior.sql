-- needs: hdim
SELECT state_code,
  count(*) FILTER (WHERE overall_rating_2025 IS NOT NULL AND overall_rating_2024 IS NOT NULL AND overall_rating_2025 > overall_rating_2024) AS improved,
  count(*) FILTER (WHERE overall_rating_2025 IS NOT NULL AND overall_rating_2024 IS NOT NULL AND overall_rating_2025 < overall_rating_2024) AS worsened,
  count(*) FILTER (WHERE overall_rating_2025 IS NOT NULL AND overall_rating_2024 IS NOT NULL AND overall_rating_2025 = overall_rating_2024) AS unchanged,
  count(*) FILTER (WHERE overall_rating_2025 IS NULL OR overall_rating_2024 IS NULL) AS no_prior
FROM hdim GROUP BY state_code
