SELECT file_id, name, gender FROM ${split_text_fields} JOIN ${accepted_downloads} USING (file_id)
