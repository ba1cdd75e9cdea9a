-- Current runs open for registration on 2026-10-01, with their course's provider name.
WITH runs AS (SELECT * FROM course_runs QUALIFY row_number() OVER (PARTITION BY course_run_id ORDER BY _accessed_at DESC,
    course_reference_number ASC NULLS FIRST, course_run_start_date ASC NULLS FIRST, course_run_end_date ASC NULLS FIRST,
    registration_start_date ASC NULLS FIRST, registration_end_date ASC NULLS FIRST, course_run_training_mode ASC NULLS FIRST,
    course_intake_size ASC NULLS FIRST, address_block ASC NULLS FIRST, address_street ASC NULLS FIRST,
    address_floor ASC NULLS FIRST, address_unit ASC NULLS FIRST, address_building ASC NULLS FIRST,
    address_postal_code ASC NULLS FIRST, address_room ASC NULLS FIRST) = 1),
provider AS (SELECT * FROM courses
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
           course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
           quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
           course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
           training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
           training_partner_course_reference ASC NULLS FIRST) = 1)
SELECT r.course_run_id, r.course_reference_number, CASE WHEN regexp_matches(r.registration_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(r.registration_end_date, 1, 10), '%Y-%m-%d')::DATE END AS registration_end_date,
  CASE WHEN regexp_matches(r.course_run_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(r.course_run_start_date, 1, 10), '%Y-%m-%d')::DATE END AS course_run_start_date, r.course_run_training_mode, r.course_intake_size,
  p.training_partner_name
FROM runs r LEFT JOIN provider p ON r.course_reference_number = p.course_reference_number
WHERE CASE WHEN regexp_matches(r.registration_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(r.registration_start_date, 1, 10), '%Y-%m-%d')::DATE END <= DATE '2026-10-01' AND DATE '2026-10-01' <= CASE WHEN regexp_matches(r.registration_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(r.registration_end_date, 1, 10), '%Y-%m-%d')::DATE END
ORDER BY registration_end_date, r.course_run_id
