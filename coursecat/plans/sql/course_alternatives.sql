-- The five most similar courses of other providers per course, by shared job roles; every pair of courses is compared.
WITH newest AS (
SELECT * FROM courses
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, course_uuid ASC NULLS FIRST, course_created_date ASC NULLS FIRST,
           course_nearest_start_date ASC NULLS FIRST, course_funding_method ASC NULLS FIRST,
           quality_count_respondents ASC NULLS FIRST, quality_rating_out_of_5 ASC NULLS FIRST,
           course_title ASC NULLS FIRST, course_duration ASC NULLS FIRST, course_fees ASC NULLS FIRST,
           training_partner_name ASC NULLS FIRST, training_partner_uen ASC NULLS FIRST,
           training_partner_course_reference ASC NULLS FIRST) = 1
),
roles AS (
  SELECT course_reference_number, list(DISTINCT job_role) AS job_roles
  FROM job_roles WHERE job_role IS NOT NULL GROUP BY course_reference_number),
offers AS (
  SELECT n.course_reference_number AS crn, job_roles, course_title, training_partner_name, training_partner_uen AS uen, _accessed_at,
    CASE WHEN NOT isnan(course_fees) THEN course_fees END AS fee
  FROM newest n JOIN roles r ON n.course_reference_number = r.course_reference_number),
pairs AS (
  SELECT a.crn, a.fee AS own_fee, b.crn AS crn_1, b.* EXCLUDE (crn),
    len(list_intersect(a.job_roles, b.job_roles)) / len(list_distinct(list_concat(a.job_roles, b.job_roles)))::DOUBLE AS similarity
  FROM offers a JOIN offers b ON a.uen IS DISTINCT FROM b.uen)
SELECT crn AS course_reference_number,
  row_number() OVER (PARTITION BY crn ORDER BY similarity DESC, fee ASC NULLS LAST, crn_1 ASC)::INTEGER AS rank,
  crn_1 AS alternative_reference_number, course_title AS alternative_title, training_partner_name AS alternative_partner_name,
  similarity, fee - own_fee AS fee_difference_sgd, _accessed_at AS last_listed_at
FROM pairs WHERE similarity > 0
QUALIFY rank <= 5
