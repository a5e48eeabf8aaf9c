-- Lines of the first load of every file, repeated rows of a load counted once.
SELECT DISTINCT d.dataset_id, d.file_name, d.line_no, d.line, d.loaded_at
FROM data_lines d
JOIN (SELECT file_name, min(loaded_at) AS first_at FROM data_lines GROUP BY file_name) f
  ON d.file_name = f.file_name AND d.loaded_at = f.first_at
