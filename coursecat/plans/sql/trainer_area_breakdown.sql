-- Areas with course counts per trainer, and the number of distinct known areas.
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
    ON p.course_reference_number = c.course_reference_number), counts AS (SELECT trainer_uuid, area_of_training_id, area_of_training_text,
    count(DISTINCT course_reference_number) AS count_by_area_of_training
  FROM bridge GROUP BY ALL)
SELECT trainer_uuid,
  list({'area_of_training_id': area_of_training_id, 'area_of_training_text': area_of_training_text,
        'count_by_area_of_training': count_by_area_of_training}
       ORDER BY area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST,
                count_by_area_of_training ASC) AS areas_of_training,
  count(DISTINCT area_of_training_id) AS count_areas_of_training
FROM counts GROUP BY trainer_uuid
