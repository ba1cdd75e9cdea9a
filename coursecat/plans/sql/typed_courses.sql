-- Listing rows typed: ISO date prefixes, whole-number respondents, decimal ratings; junk becomes NULL.
SELECT course_reference_number, course_title,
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
FROM courses
