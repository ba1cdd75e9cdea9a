-- Signed days between registration close and start, and registration open and close.
WITH r AS (
  SELECT course_run_id, course_reference_number,
    CASE WHEN regexp_matches(course_run_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(course_run_start_date, 1, 10), '%Y-%m-%d')::DATE END AS course_run_start_date,
    CASE WHEN regexp_matches(registration_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(registration_start_date, 1, 10), '%Y-%m-%d')::DATE END AS registration_start_date,
    CASE WHEN regexp_matches(registration_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(registration_end_date, 1, 10), '%Y-%m-%d')::DATE END AS registration_end_date
  FROM course_runs)
SELECT *, (course_run_start_date - registration_end_date)::BIGINT AS days_registration_end_2_course_start,
  (registration_end_date - registration_start_date)::BIGINT AS days_registration_start2end
FROM r
