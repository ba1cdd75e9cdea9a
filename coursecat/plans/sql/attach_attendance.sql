-- Each typed listing row with its course's latest attendee count.
WITH typed AS (SELECT course_reference_number, training_partner_uen, training_partner_name,
    CASE WHEN regexp_matches(trim(quality_count_respondents), '^[+-]?[0-9]+$')
         THEN try_cast(trim(quality_count_respondents) AS BIGINT) END AS count_quality_respondents,
    CASE WHEN isnan(try_cast(quality_rating_out_of_5 AS DOUBLE)) THEN NULL
         ELSE try_cast(quality_rating_out_of_5 AS DOUBLE) END AS quality_rating_out_of_5,
    course_fees AS course_fees_sgd,
    CASE WHEN regexp_matches(course_created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(course_created_date, 1, 10), '%Y-%m-%d')::DATE END AS course_created_date
  FROM courses),
latest AS (SELECT course_reference_number, count_attendees FROM course_details
  QUALIFY row_number() OVER (
    PARTITION BY course_reference_number
    ORDER BY _accessed_at DESC, course_title ASC NULLS FIRST, course_objective ASC NULLS FIRST,
             course_content ASC NULLS FIRST, entry_requirement ASC NULLS FIRST, training_days ASC NULLS FIRST,
             training_duration_hours ASC NULLS FIRST, count_attendees ASC NULLS FIRST,
             qualification_attained_id ASC NULLS FIRST, qualification_attained_name ASC NULLS FIRST) = 1)
SELECT t.course_reference_number, t.training_partner_uen, t.training_partner_name,
  t.count_quality_respondents, t.quality_rating_out_of_5, t.course_fees_sgd, t.course_created_date,
  l.count_attendees
FROM typed t LEFT JOIN latest l ON t.course_reference_number = l.course_reference_number
