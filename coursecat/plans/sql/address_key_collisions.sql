-- Address keys standing for two or more distinct seven-part addresses.
SELECT md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) AS address_room_uuid,
  count(DISTINCT (address_block, address_street, address_floor, address_unit, address_building,
                  address_postal_code, address_room)) AS count_addresses,
  count(DISTINCT course_run_id) AS count_course_runs
FROM course_runs WHERE md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (address_block, address_street, address_floor, address_unit, address_building,
                  address_postal_code, address_room)) >= 2
