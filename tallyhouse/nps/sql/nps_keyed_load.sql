SELECT * FROM (SELECT DISTINCT * FROM nps_responses WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
