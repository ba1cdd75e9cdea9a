-- One mode per course from its newest fetch; smallest description, NULL first.
SELECT course_reference_number, mode_of_training_description FROM mode_of_trainings
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, mode_of_training_description ASC NULLS FIRST) = 1
