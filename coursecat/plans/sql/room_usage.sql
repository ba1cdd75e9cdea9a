-- Distinct courses and runs per complete address.
SELECT md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) AS address_room_uuid, address_block, address_street, address_floor, address_unit,
  address_building, address_postal_code, address_room,
  count(DISTINCT course_reference_number) AS count_courses, count(DISTINCT course_run_id) AS count_course_runs
FROM course_runs WHERE address_block IS NOT NULL AND address_street IS NOT NULL AND address_floor IS NOT NULL AND address_unit IS NOT NULL AND address_building IS NOT NULL AND address_postal_code IS NOT NULL AND address_room IS NOT NULL
GROUP BY ALL
