-- Location model: complete addresses geocoded by postal code.
WITH rooms AS (
  SELECT md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) AS address_room_uuid, address_block, address_street, address_floor, address_unit,
    address_building, address_postal_code, address_room,
    count(DISTINCT course_reference_number) AS count_courses, count(DISTINCT course_run_id) AS count_course_runs
  FROM course_runs WHERE address_block IS NOT NULL AND address_street IS NOT NULL AND address_floor IS NOT NULL AND address_unit IS NOT NULL AND address_building IS NOT NULL AND address_postal_code IS NOT NULL AND address_room IS NOT NULL GROUP BY ALL)
SELECT r.address_room_uuid, r.address_postal_code,
  coalesce(a.block_number, r.address_block) AS address_block,
  coalesce(a.road_name, r.address_street) AS address_street,
  r.address_building, r.address_floor, r.address_unit, r.address_room,
  a.latitutde AS latitude, a.longitude, r.count_courses, r.count_course_runs
FROM rooms r LEFT JOIN addresses a ON r.address_postal_code = a.postal_code
ORDER BY r.address_postal_code ASC NULLS FIRST, r.address_room ASC NULLS FIRST
