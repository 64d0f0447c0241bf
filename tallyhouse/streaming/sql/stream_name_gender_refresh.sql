SELECT source_path, name, gender
FROM ${split_text_fields} JOIN ${accepted_downloads} USING (file_id)
WHERE is_newest
