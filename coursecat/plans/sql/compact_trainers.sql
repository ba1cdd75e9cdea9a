-- Newest whole trainers row per (run, id number, uuid), NULL matching NULL.
SELECT * FROM trainers
QUALIFY row_number() OVER (
  PARTITION BY course_run_id, trainer_id_number, trainer_uuid
  ORDER BY _accessed_at DESC, course_reference_number ASC NULLS FIRST, trainer_id ASC NULLS FIRST,
           trainer_id_type_code ASC NULLS FIRST, trainer_name ASC NULLS FIRST,
           trainer_email ASC NULLS FIRST, trainer_practice_area ASC NULLS FIRST,
           trainer_qualification_level ASC NULLS FIRST, trainer_experience ASC NULLS FIRST) = 1
