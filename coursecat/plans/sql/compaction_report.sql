-- Rows per raw table now, and distinct key values compaction would keep.
SELECT 'courses' AS table_name, (SELECT count(*) FROM courses) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number FROM courses)) AS rows_after
UNION ALL
SELECT 'training_areas' AS table_name, (SELECT count(*) FROM training_areas) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,area_of_training_id FROM training_areas)) AS rows_after
UNION ALL
SELECT 'languages' AS table_name, (SELECT count(*) FROM languages) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,language_of_instruction FROM languages)) AS rows_after
UNION ALL
SELECT 'featured_initiatives' AS table_name, (SELECT count(*) FROM featured_initiatives) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,featured_initiatives_tag FROM featured_initiatives)) AS rows_after
UNION ALL
SELECT 'scheme_initiatives' AS table_name, (SELECT count(*) FROM scheme_initiatives) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,scheme_initiatives_tag FROM scheme_initiatives)) AS rows_after
UNION ALL
SELECT 'course_details' AS table_name, (SELECT count(*) FROM course_details) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number FROM course_details)) AS rows_after
UNION ALL
SELECT 'mode_of_trainings' AS table_name, (SELECT count(*) FROM mode_of_trainings) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,mode_of_training_description FROM mode_of_trainings)) AS rows_after
UNION ALL
SELECT 'job_roles' AS table_name, (SELECT count(*) FROM job_roles) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_reference_number,job_role FROM job_roles)) AS rows_after
UNION ALL
SELECT 'course_runs' AS table_name, (SELECT count(*) FROM course_runs) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_run_id FROM course_runs)) AS rows_after
UNION ALL
SELECT 'trainers' AS table_name, (SELECT count(*) FROM trainers) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT course_run_id,trainer_id_number,trainer_uuid FROM trainers)) AS rows_after
