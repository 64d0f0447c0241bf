SELECT DISTINCT ON (id) *,
       CASE WHEN score IN (9, 10) THEN 'promoter'
            WHEN score IN (7, 8) THEN 'passive'
            WHEN score BETWEEN 0 AND 6 THEN 'detractor' END AS category
FROM nps_responses
WHERE id IS NOT NULL
ORDER BY created_at DESC NULLS LAST, score DESC NULLS LAST
