-- Course keys of satellite and detail tables that no listing row carries.
SELECT 'training_areas' AS table_name, course_reference_number, count(*) AS row_count FROM training_areas
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'languages' AS table_name, course_reference_number, count(*) AS row_count FROM languages
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'featured_initiatives' AS table_name, course_reference_number, count(*) AS row_count FROM featured_initiatives
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'scheme_initiatives' AS table_name, course_reference_number, count(*) AS row_count FROM scheme_initiatives
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'course_details' AS table_name, course_reference_number, count(*) AS row_count FROM course_details
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'mode_of_trainings' AS table_name, course_reference_number, count(*) AS row_count FROM mode_of_trainings
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'job_roles' AS table_name, course_reference_number, count(*) AS row_count FROM job_roles
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'course_runs' AS table_name, course_reference_number, count(*) AS row_count FROM course_runs
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
UNION ALL
SELECT 'trainers' AS table_name, course_reference_number, count(*) AS row_count FROM trainers
WHERE course_reference_number IS NOT NULL
  AND course_reference_number NOT IN (SELECT course_reference_number FROM courses WHERE course_reference_number IS NOT NULL)
GROUP BY course_reference_number
