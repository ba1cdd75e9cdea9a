-- Newest whole listing row per course reference number; ties to the smallest remaining columns, NULL first.
SELECT * FROM courses
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
           course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
           quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
           course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
           training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
           training_partner_course_reference ASC NULLS FIRST) = 1
