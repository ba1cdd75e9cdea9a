-- Tracked listing fields that changed since each course's previous stored version.
WITH versions AS (
  SELECT * FROM courses WHERE course_reference_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY course_reference_number, _accessed_at
    ORDER BY course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
             course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
             quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
             course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
             training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
             training_partner_course_reference ASC NULLS FIRST) = 1),
paired AS (
  SELECT v.*, lag(_accessed_at) OVER w AS previous_at,
    lag(course_title) OVER w AS p_title, lag(course_fees) OVER w AS p_fees,
    lag(training_partner_uen) OVER w AS p_uen, lag(training_partner_name) OVER w AS p_name,
    lag(quality_rating_out_of_5) OVER w AS p_rating, lag(course_duration) OVER w AS p_duration
  FROM versions v WINDOW w AS (PARTITION BY course_reference_number ORDER BY _accessed_at)),
changes AS (
  SELECT course_reference_number, _accessed_at AS changed_at, previous_at,
    list_filter([
      CASE WHEN course_duration IS DISTINCT FROM p_duration THEN 'course_duration' END,
      CASE WHEN course_fees IS DISTINCT FROM p_fees THEN 'course_fees' END,
      CASE WHEN course_title IS DISTINCT FROM p_title THEN 'course_title' END,
      CASE WHEN quality_rating_out_of_5 IS DISTINCT FROM p_rating THEN 'quality_rating_out_of_5' END,
      CASE WHEN training_partner_name IS DISTINCT FROM p_name THEN 'training_partner_name' END,
      CASE WHEN training_partner_uen IS DISTINCT FROM p_uen THEN 'training_partner_uen' END], lambda x: x IS NOT NULL)
      AS changed_columns
  FROM paired WHERE previous_at IS NOT NULL)
SELECT * FROM changes WHERE len(changed_columns) > 0
