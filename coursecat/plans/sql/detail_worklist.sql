-- Sorted distinct listed crns with 1-based positions, NULL first.
SELECT course_reference_number,
  row_number() OVER (ORDER BY course_reference_number ASC NULLS FIRST) AS position
FROM (SELECT DISTINCT course_reference_number FROM courses)
