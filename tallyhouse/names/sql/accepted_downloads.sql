SELECT file_id, source_path,
       lag(file_id) OVER in_time AS previous_id, lead(file_id) OVER in_time IS NULL AS is_newest
FROM name_gender_files
WHERE body IS NOT NULL
  AND file_id NOT IN (SELECT file_id FROM ${split_text_fields} WHERE field_count <> 2)
WINDOW in_time AS (PARTITION BY source_path ORDER BY fetched_at, file_id)
