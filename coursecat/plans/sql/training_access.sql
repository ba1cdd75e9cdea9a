-- Distance to the nearest training room and what is taught within 2 km, per located postal code; every pair is measured.
WITH newest AS (
  SELECT * FROM course_runs QUALIFY row_number() OVER (PARTITION BY course_run_id ORDER BY _accessed_at DESC,
    course_reference_number ASC NULLS FIRST, course_run_start_date ASC NULLS FIRST, course_run_end_date ASC NULLS FIRST,
    registration_start_date ASC NULLS FIRST, registration_end_date ASC NULLS FIRST, course_run_training_mode ASC NULLS FIRST,
    course_intake_size ASC NULLS FIRST, address_block ASC NULLS FIRST, address_street ASC NULLS FIRST,
    address_floor ASC NULLS FIRST, address_unit ASC NULLS FIRST, address_building ASC NULLS FIRST,
    address_postal_code ASC NULLS FIRST, address_room ASC NULLS FIRST) = 1),
runs AS (
  SELECT * FROM newest
  WHERE address_block IS NOT NULL AND address_street IS NOT NULL AND address_floor IS NOT NULL AND address_unit IS NOT NULL AND address_building IS NOT NULL AND address_postal_code IS NOT NULL AND address_room IS NOT NULL),
points AS (
  SELECT DISTINCT postal_code, latitutde AS latitude, longitude FROM addresses
  WHERE NOT isnan(latitutde) AND NOT isnan(longitude)),
rooms AS (SELECT * FROM points WHERE postal_code IN (SELECT address_postal_code FROM runs)),
distances AS (
  SELECT p.*, r.postal_code AS room_code, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(r.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - p.longitude) / 2), 2)))) AS km
  FROM points p LEFT JOIN rooms r ON true),
nearest AS (SELECT postal_code, latitude, longitude, min(km) AS nearest_room_km FROM distances GROUP BY ALL),
taught AS (
  SELECT d.postal_code, d.latitude, d.longitude, count(DISTINCT course_reference_number) AS count_courses,
    count(DISTINCT course_run_id) AS count_course_runs
  FROM distances d JOIN runs r ON d.room_code = r.address_postal_code WHERE km <= 2 GROUP BY ALL)
SELECT n.*, coalesce(count_courses, 0) AS count_courses, coalesce(count_course_runs, 0) AS count_course_runs
FROM nearest n LEFT JOIN taught t ON n.postal_code = t.postal_code AND n.latitude = t.latitude AND n.longitude = t.longitude
