SELECT created_at::DATE AS survey_date, count(*) AS responses,
       count(*) FILTER (promotes) AS promoters, count(*) FILTER (detracts) AS detractors,
       100 * (promoters - detractors) / responses AS nps
FROM ${counted_answers}
GROUP BY 1
