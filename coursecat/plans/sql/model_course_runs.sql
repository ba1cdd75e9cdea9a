-- Course-run model: each stored run with dates, key, provider, latest area, roster and gaps.
WITH runs AS (
  SELECT course_run_id, course_reference_number,
    CASE WHEN regexp_matches(course_run_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(course_run_start_date, 1, 10), '%Y-%m-%d')::DATE END AS course_run_start_date, CASE WHEN regexp_matches(course_run_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(course_run_end_date, 1, 10), '%Y-%m-%d')::DATE END AS course_run_end_date,
    CASE WHEN regexp_matches(registration_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(registration_start_date, 1, 10), '%Y-%m-%d')::DATE END AS registration_start_date, CASE WHEN regexp_matches(registration_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(registration_end_date, 1, 10), '%Y-%m-%d')::DATE END AS registration_end_date,
    course_run_training_mode, course_intake_size, md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) AS address_room_uuid
  FROM course_runs),
provider AS (SELECT * FROM courses
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
           course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
           quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
           course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
           training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
           training_partner_course_reference ASC NULLS FIRST) = 1),
area AS (SELECT course_reference_number, area_of_training_id, area_of_training_text FROM training_areas
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1),
roster AS (SELECT course_run_id, list_sort(list_distinct(list(coalesce(trainer_uuid, '')))) AS trainer_uuids,
             count(DISTINCT trainer_uuid) AS n FROM trainers GROUP BY course_run_id)
SELECT r.course_run_id, r.course_reference_number, a.area_of_training_id, a.area_of_training_text,
  r.course_run_start_date, r.course_run_end_date, r.registration_start_date, r.registration_end_date,
  r.course_run_training_mode, r.course_intake_size, r.address_room_uuid,
  p.training_partner_uen, p.training_partner_name,
  coalesce(ro.trainer_uuids, []::VARCHAR[]) AS trainer_uuids, coalesce(ro.n, 0)::BIGINT AS count_trainers_with_info,
  (r.course_run_start_date - r.registration_end_date)::BIGINT AS days_registration_end_2_course_start,
  (r.registration_end_date - r.registration_start_date)::BIGINT AS days_registration_start2end
FROM runs r
LEFT JOIN provider p ON r.course_reference_number = p.course_reference_number
LEFT JOIN area a ON r.course_reference_number = a.course_reference_number
LEFT JOIN roster ro ON r.course_run_id = ro.course_run_id
ORDER BY r.course_reference_number DESC NULLS LAST, r.course_run_id ASC
