-- Courses and attendees per exact job role text.
WITH att AS (  WITH latest AS (
    SELECT * FROM course_details
    QUALIFY row_number() OVER (
      PARTITION BY course_reference_number
      ORDER BY _accessed_at DESC, course_title ASC NULLS FIRST, course_objective ASC NULLS FIRST,
               course_content ASC NULLS FIRST, entry_requirement ASC NULLS FIRST, training_days ASC NULLS FIRST,
               training_duration_hours ASC NULLS FIRST, count_attendees ASC NULLS FIRST,
               qualification_attained_id ASC NULLS FIRST, qualification_attained_name ASC NULLS FIRST) = 1)
  SELECT course_reference_number, course_objective, course_content, entry_requirement,
    CASE WHEN isnan(try_cast(training_duration_hours AS DOUBLE)) THEN NULL
         ELSE try_cast(training_duration_hours AS DOUBLE) END AS training_duration_hours,
    count_attendees,
    nullif(qualification_attained_id, '') AS qualification_attained_id,
    nullif(qualification_attained_name, '') AS qualification_attained_name
  FROM latest),
pairs AS (SELECT DISTINCT job_role, course_reference_number FROM job_roles)
SELECT p.job_role, count(DISTINCT p.course_reference_number) AS count_courses,
  sum(a.count_attendees)::BIGINT AS total_attendees
FROM pairs p LEFT JOIN att a ON p.course_reference_number = a.course_reference_number
GROUP BY p.job_role
