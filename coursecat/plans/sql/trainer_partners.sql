-- Distinct providers per trainer and the number of distinct uens.
WITH bridge AS (SELECT p.trainer_uuid, p.course_reference_number, a.area_of_training_id, a.area_of_training_text,
    c.training_partner_uen, c.training_partner_name
  FROM (SELECT DISTINCT trainer_uuid, course_reference_number FROM trainers
        WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> '') p
  LEFT JOIN (SELECT course_reference_number, area_of_training_id, area_of_training_text FROM training_areas
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1) a ON p.course_reference_number = a.course_reference_number
  LEFT JOIN (SELECT DISTINCT course_reference_number, training_partner_uen, training_partner_name FROM courses
             WHERE training_partner_uen IS NOT NULL AND training_partner_name IS NOT NULL) c
    ON p.course_reference_number = c.course_reference_number),
pairs AS (SELECT DISTINCT trainer_uuid, training_partner_uen, training_partner_name FROM bridge)
SELECT trainer_uuid,
  list({'training_partner_uen': training_partner_uen, 'training_partner_name': training_partner_name}
       ORDER BY training_partner_uen ASC NULLS FIRST, training_partner_name ASC NULLS FIRST) AS training_partners,
  count(DISTINCT training_partner_uen) AS count_training_partners
FROM pairs GROUP BY trainer_uuid
