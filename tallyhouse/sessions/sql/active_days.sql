SELECT DISTINCT userid, ts::DATE AS day, date_trunc('month', ts)::DATE AS month
FROM ${timed_rows}
WHERE userid IS NOT NULL AND ts IS NOT NULL
