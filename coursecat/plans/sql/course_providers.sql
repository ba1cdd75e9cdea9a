-- Every (crn, uen, name) a course was listed under.
SELECT DISTINCT course_reference_number, training_partner_uen, training_partner_name
FROM courses WHERE training_partner_uen IS NOT NULL AND training_partner_name IS NOT NULL
