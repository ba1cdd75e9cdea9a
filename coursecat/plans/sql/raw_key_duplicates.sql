-- Distinct keys, keys with several rows, and exact repeated rows per raw table.
SELECT 'courses' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number FROM courses)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number FROM courses GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM courses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM courses)) AS repeated_rows
UNION ALL
SELECT 'training_areas' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,area_of_training_id FROM training_areas)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,area_of_training_id FROM training_areas GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM training_areas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM training_areas)) AS repeated_rows
UNION ALL
SELECT 'languages' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,language_of_instruction FROM languages)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,language_of_instruction FROM languages GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM languages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM languages)) AS repeated_rows
UNION ALL
SELECT 'featured_initiatives' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,featured_initiatives_tag FROM featured_initiatives)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,featured_initiatives_tag FROM featured_initiatives GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM featured_initiatives) - (SELECT count(*) FROM (SELECT DISTINCT * FROM featured_initiatives)) AS repeated_rows
UNION ALL
SELECT 'scheme_initiatives' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,scheme_initiatives_tag FROM scheme_initiatives)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,scheme_initiatives_tag FROM scheme_initiatives GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM scheme_initiatives) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_initiatives)) AS repeated_rows
UNION ALL
SELECT 'course_details' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number FROM course_details)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number FROM course_details GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM course_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM course_details)) AS repeated_rows
UNION ALL
SELECT 'mode_of_trainings' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,mode_of_training_description FROM mode_of_trainings)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,mode_of_training_description FROM mode_of_trainings GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM mode_of_trainings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mode_of_trainings)) AS repeated_rows
UNION ALL
SELECT 'job_roles' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,job_role FROM job_roles)) AS keys,
  (SELECT count(*) FROM (SELECT course_reference_number,job_role FROM job_roles GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM job_roles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_roles)) AS repeated_rows
UNION ALL
SELECT 'course_runs' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_run_id FROM course_runs)) AS keys,
  (SELECT count(*) FROM (SELECT course_run_id FROM course_runs GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM course_runs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM course_runs)) AS repeated_rows
UNION ALL
SELECT 'trainers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT course_run_id,trainer_id_number,trainer_uuid FROM trainers)) AS keys,
  (SELECT count(*) FROM (SELECT course_run_id,trainer_id_number,trainer_uuid FROM trainers GROUP BY ALL HAVING count(*) > 1)) AS keys_with_versions,
  (SELECT count(*) FROM trainers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trainers)) AS repeated_rows
