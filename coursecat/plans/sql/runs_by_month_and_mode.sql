-- Current runs and total intake per start month and mode.
WITH runs AS (SELECT * FROM course_runs QUALIFY row_number() OVER (PARTITION BY course_run_id ORDER BY _accessed_at DESC,
    course_reference_number ASC NULLS FIRST, course_run_start_date ASC NULLS FIRST, course_run_end_date ASC NULLS FIRST,
    registration_start_date ASC NULLS FIRST, registration_end_date ASC NULLS FIRST, course_run_training_mode ASC NULLS FIRST,
    course_intake_size ASC NULLS FIRST, address_block ASC NULLS FIRST, address_street ASC NULLS FIRST,
    address_floor ASC NULLS FIRST, address_unit ASC NULLS FIRST, address_building ASC NULLS FIRST,
    address_postal_code ASC NULLS FIRST, address_room ASC NULLS FIRST) = 1)
SELECT date_trunc('month', CASE WHEN regexp_matches(course_run_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(course_run_start_date, 1, 10), '%Y-%m-%d')::DATE END)::DATE AS start_month, course_run_training_mode,
  count(*) AS count_course_runs, sum(course_intake_size)::BIGINT AS total_intake
FROM runs GROUP BY ALL
