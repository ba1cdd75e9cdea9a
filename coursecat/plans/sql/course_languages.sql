-- Sorted distinct languages per course and their number.
SELECT course_reference_number,
  list_sort(list_distinct(list(language_of_instruction))) AS languages_of_instruction,
  count(DISTINCT language_of_instruction) AS count_languages
FROM languages GROUP BY course_reference_number
