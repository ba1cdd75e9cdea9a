-- Every identified trainer row with the trainer's newest id number, id type and name.
SELECT course_reference_number, course_run_id, trainer_uuid,
    first_value(trainer_id_number) OVER w AS trainer_id_number,
    first_value(trainer_id_type_code) OVER w AS trainer_id_type_code,
    first_value(trainer_name) OVER w AS trainer_name,
    trainer_email, trainer_practice_area, trainer_experience
  FROM trainers WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> ''
  WINDOW w AS (PARTITION BY trainer_uuid ORDER BY _accessed_at DESC, course_reference_number ASC NULLS FIRST, course_run_id ASC NULLS FIRST, trainer_id ASC NULLS FIRST, trainer_id_number ASC NULLS FIRST, trainer_id_type_code ASC NULLS FIRST, trainer_name ASC NULLS FIRST, trainer_email ASC NULLS FIRST, trainer_practice_area ASC NULLS FIRST, trainer_qualification_level ASC NULLS FIRST, trainer_experience ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
