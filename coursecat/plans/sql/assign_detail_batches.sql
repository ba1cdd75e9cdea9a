-- The sorted work list cut into consecutive batches of 100.
SELECT course_reference_number, position, (position - 1) // 100 AS batch
FROM (SELECT course_reference_number,
        row_number() OVER (ORDER BY course_reference_number ASC NULLS FIRST) AS position
      FROM (SELECT DISTINCT course_reference_number FROM courses))
