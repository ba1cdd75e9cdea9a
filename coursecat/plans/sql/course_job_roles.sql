-- Sorted distinct job roles per course.
SELECT course_reference_number, list_sort(list_distinct(list(job_role))) AS job_roles
FROM job_roles GROUP BY course_reference_number
