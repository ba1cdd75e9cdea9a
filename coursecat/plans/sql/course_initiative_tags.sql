-- Sorted distinct tags of both tag tables per course.
SELECT course_reference_number, list_sort(list_distinct(list(tag))) AS initiatives_tags
FROM (SELECT course_reference_number, featured_initiatives_tag AS tag FROM featured_initiatives
      UNION ALL
      SELECT course_reference_number, scheme_initiatives_tag AS tag FROM scheme_initiatives)
GROUP BY course_reference_number
