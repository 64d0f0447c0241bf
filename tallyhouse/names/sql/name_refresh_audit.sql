WITH accepted AS ${accepted_downloads},
lines AS (SELECT file_id, line FROM ${download_lines}),
earlier AS (SELECT a.file_id, line FROM accepted a JOIN lines ON lines.file_id = a.previous_id),
gained AS (FROM lines EXCEPT ALL FROM earlier),
lost AS (FROM earlier EXCEPT ALL FROM lines),
counts AS (
    SELECT file_id,
           (SELECT count(*) FROM lines WHERE file_id = a.file_id) AS records,
           (SELECT count(*) FROM gained WHERE file_id = a.file_id) AS added,
           (SELECT count(*) FROM lost WHERE file_id = a.file_id) AS removed
    FROM accepted a
)
SELECT file_id, source_path, records IS NOT NULL AS accepted, records, added, removed
FROM name_gender_files LEFT JOIN counts USING (file_id)
