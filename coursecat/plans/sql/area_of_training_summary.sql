-- Courses, runs, mean listed fee and attendees per latest area of training.
WITH area AS (SELECT course_reference_number, area_of_training_id, area_of_training_text FROM training_areas
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1),
fee AS (SELECT * FROM courses
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
           course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
           quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
           course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
           training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
           training_partner_course_reference ASC NULLS FIRST) = 1),
att AS (  WITH latest AS (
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
courses_per AS (
  SELECT a.area_of_training_id, a.area_of_training_text, count(DISTINCT a.course_reference_number) AS count_courses,
    avg(f.course_fees) AS average_course_fees_sgd, sum(d.count_attendees)::BIGINT AS total_attendees
  FROM area a LEFT JOIN fee f ON a.course_reference_number = f.course_reference_number
  LEFT JOIN att d ON a.course_reference_number = d.course_reference_number
  WHERE a.course_reference_number IS NOT NULL GROUP BY ALL),
runs_per AS (
  SELECT a.area_of_training_id, a.area_of_training_text, count(DISTINCT r.course_run_id) AS n
  FROM area a JOIN course_runs r ON a.course_reference_number = r.course_reference_number
  WHERE a.course_reference_number IS NOT NULL GROUP BY ALL)
SELECT c.area_of_training_id, c.area_of_training_text, c.count_courses, coalesce(r.n, 0) AS count_course_runs,
  c.average_course_fees_sgd, c.total_attendees
FROM courses_per c LEFT JOIN runs_per r
  ON c.area_of_training_id IS NOT DISTINCT FROM r.area_of_training_id
 AND c.area_of_training_text IS NOT DISTINCT FROM r.area_of_training_text
