-- Each stored run with its separator-free MD5 room address key.
SELECT course_run_id, course_reference_number, md5(address_block || address_street || address_floor || address_unit || address_building || address_postal_code || address_room) AS address_room_uuid FROM course_runs
