SELECT created_at, score >= 9 AS promotes, score <= 6 AS detracts
FROM ${nps_categories}
WHERE created_at IS NOT NULL AND score BETWEEN 0 AND 10
