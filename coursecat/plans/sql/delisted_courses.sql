-- Courses whose newest listing row is older than the newest listing stamp.
SELECT course_reference_number, max(_accessed_at) AS last_seen_at, count(DISTINCT _accessed_at) AS listing_versions
FROM courses WHERE course_reference_number IS NOT NULL
GROUP BY course_reference_number
HAVING max(_accessed_at) < (SELECT max(_accessed_at) FROM courses)
