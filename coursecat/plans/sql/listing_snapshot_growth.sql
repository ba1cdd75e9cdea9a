-- Courses seen, new and gone at each listing stamp.
WITH stamps AS (SELECT DISTINCT _accessed_at FROM courses),
ordered AS (SELECT _accessed_at, lag(_accessed_at) OVER (ORDER BY _accessed_at) AS prev FROM stamps),
seen AS (SELECT DISTINCT course_reference_number, _accessed_at FROM courses WHERE course_reference_number IS NOT NULL),
firsts AS (SELECT course_reference_number, min(_accessed_at) AS first_at FROM seen GROUP BY 1)
SELECT o._accessed_at AS snapshot_at,
  (SELECT count(*) FROM seen s WHERE s._accessed_at = o._accessed_at) AS courses_seen,
  (SELECT count(*) FROM firsts f WHERE f.first_at = o._accessed_at) AS new_courses,
  (SELECT count(*) FROM seen p WHERE p._accessed_at = o.prev
     AND NOT EXISTS (SELECT 1 FROM seen c WHERE c._accessed_at = o._accessed_at
                     AND c.course_reference_number = p.course_reference_number)) AS gone_courses
FROM ordered o ORDER BY snapshot_at
