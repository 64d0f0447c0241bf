SELECT id, if(id IS NULL, 'missing', 'duplicate') AS violation, count(*) AS row_count,
       count(DISTINCT {created_at: created_at, score: score}) AS distinct_rows
FROM nps_responses
GROUP BY id
HAVING id IS NULL OR row_count > 1
