-- Runs taught and their intake per identified trainer and start month.
WITH runs AS (SELECT * FROM course_runs QUALIFY row_number() OVER (PARTITION BY course_run_id ORDER BY _accessed_at DESC,
    course_reference_number ASC NULLS FIRST, course_run_start_date ASC NULLS FIRST, course_run_end_date ASC NULLS FIRST,
    registration_start_date ASC NULLS FIRST, registration_end_date ASC NULLS FIRST, course_run_training_mode ASC NULLS FIRST,
    course_intake_size ASC NULLS FIRST, address_block ASC NULLS FIRST, address_street ASC NULLS FIRST,
    address_floor ASC NULLS FIRST, address_unit ASC NULLS FIRST, address_building ASC NULLS FIRST,
    address_postal_code ASC NULLS FIRST, address_room ASC NULLS FIRST) = 1),
pairs AS (SELECT DISTINCT trainer_uuid, course_run_id FROM trainers WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> '')
SELECT p.trainer_uuid,
  date_trunc('month', CASE WHEN regexp_matches(r.course_run_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(substr(r.course_run_start_date, 1, 10), '%Y-%m-%d')::DATE END)::DATE AS start_month,
  count(*) AS count_course_runs, sum(r.course_intake_size)::BIGINT AS total_intake
FROM pairs p JOIN runs r ON p.course_run_id = r.course_run_id
GROUP BY ALL
