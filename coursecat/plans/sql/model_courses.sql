-- Course model: listing rows joined by the anchor's key to six per-course satellites (full outer joins).
WITH anchor AS (SELECT course_reference_number, course_title,
  CASE WHEN regexp_matches(course_created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(substr(course_created_date, 1, 10), '%Y-%m-%d')::DATE END AS course_created_date,
  course_fees AS course_fees_sgd, course_funding_method,
  CASE WHEN regexp_matches(course_nearest_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(substr(course_nearest_start_date, 1, 10), '%Y-%m-%d')::DATE END AS course_nearest_start_date,
  course_duration,
  CASE WHEN regexp_matches(trim(quality_count_respondents), '^[+-]?[0-9]+$')
       THEN try_cast(trim(quality_count_respondents) AS BIGINT) END AS count_quality_respondents,
  CASE WHEN isnan(try_cast(quality_rating_out_of_5 AS DOUBLE)) THEN NULL
       ELSE try_cast(quality_rating_out_of_5 AS DOUBLE) END AS quality_rating_out_of_5,
  training_partner_uen, training_partner_name, _accessed_at
FROM courses),
details AS (  WITH latest AS (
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
tags AS (SELECT course_reference_number, list_sort(list_distinct(list(tag))) AS initiatives_tags
FROM (SELECT course_reference_number, featured_initiatives_tag AS tag FROM featured_initiatives
      UNION ALL
      SELECT course_reference_number, scheme_initiatives_tag AS tag FROM scheme_initiatives)
GROUP BY course_reference_number),
langs AS (SELECT course_reference_number,
  list_sort(list_distinct(list(language_of_instruction))) AS languages_of_instruction,
  count(DISTINCT language_of_instruction) AS count_languages
FROM languages GROUP BY course_reference_number),
roles AS (SELECT course_reference_number, list_sort(list_distinct(list(job_role))) AS job_roles
FROM job_roles GROUP BY course_reference_number),
area AS (SELECT course_reference_number, area_of_training_id, area_of_training_text FROM training_areas
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1),
mode AS (SELECT course_reference_number, mode_of_training_description FROM mode_of_trainings
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, mode_of_training_description ASC NULLS FIRST) = 1)
SELECT coalesce(a.course_reference_number, d.course_reference_number) AS course_reference_number,
  a.course_created_date, a.course_title, d.course_objective, d.course_content, a.course_fees_sgd,
  a.course_funding_method, a.course_nearest_start_date, m.mode_of_training_description,
  coalesce(l.languages_of_instruction, []::VARCHAR[]) AS languages_of_instruction, l.count_languages,
  a.course_duration, d.training_duration_hours, d.entry_requirement, d.qualification_attained_id,
  d.qualification_attained_name, ar.area_of_training_id, ar.area_of_training_text,
  coalesce(r.job_roles, []::VARCHAR[]) AS job_roles, d.count_attendees, a.count_quality_respondents,
  a.quality_rating_out_of_5, a.training_partner_uen, a.training_partner_name,
  coalesce(t.initiatives_tags, []::VARCHAR[]) AS initiatives_tags
FROM anchor a
FULL JOIN details d ON a.course_reference_number = d.course_reference_number
FULL JOIN tags t ON a.course_reference_number = t.course_reference_number
FULL JOIN langs l ON a.course_reference_number = l.course_reference_number
FULL JOIN roles r ON a.course_reference_number = r.course_reference_number
FULL JOIN area ar ON a.course_reference_number = ar.course_reference_number
FULL JOIN mode m ON a.course_reference_number = m.course_reference_number
