-- Postal codes of complete addresses missing from the lookup.
SELECT address_postal_code, count(DISTINCT course_run_id) AS count_course_runs,
  count(DISTINCT course_reference_number) AS count_courses
FROM course_runs WHERE address_block IS NOT NULL AND address_street IS NOT NULL AND address_floor IS NOT NULL AND address_unit IS NOT NULL AND address_building IS NOT NULL AND address_postal_code IS NOT NULL AND address_room IS NOT NULL
  AND address_postal_code NOT IN (SELECT postal_code FROM addresses WHERE postal_code IS NOT NULL)
GROUP BY address_postal_code
