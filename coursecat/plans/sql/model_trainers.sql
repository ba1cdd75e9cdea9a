-- Trainer model (as of 2026-10-01): profile, providers, areas, courses, birth year and age.
WITH attr AS (SELECT course_reference_number, course_run_id, trainer_uuid,
    first_value(trainer_id_number) OVER w AS trainer_id_number,
    first_value(trainer_id_type_code) OVER w AS trainer_id_type_code,
    first_value(trainer_name) OVER w AS trainer_name,
    trainer_email, trainer_practice_area, trainer_experience
  FROM trainers WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> ''
  WINDOW w AS (PARTITION BY trainer_uuid ORDER BY _accessed_at DESC, course_reference_number ASC NULLS FIRST, course_run_id ASC NULLS FIRST, trainer_id ASC NULLS FIRST, trainer_id_number ASC NULLS FIRST, trainer_id_type_code ASC NULLS FIRST, trainer_name ASC NULLS FIRST, trainer_email ASC NULLS FIRST, trainer_practice_area ASC NULLS FIRST, trainer_qualification_level ASC NULLS FIRST, trainer_experience ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
profile AS (SELECT trainer_uuid, trainer_id_number, trainer_id_type_code, trainer_name,
    list_sort(list_distinct(list(coalesce(trainer_email, '')))) AS emails,
    list_sort(list_distinct(list(coalesce(trainer_practice_area, '')))) AS practice_areas,
    list_sort(list_distinct(list(coalesce(trainer_experience, '')))) AS experiences,
    count(DISTINCT course_run_id) AS count_course_runs
  FROM attr GROUP BY ALL),
bridge AS (SELECT p.trainer_uuid, p.course_reference_number, a.area_of_training_id, a.area_of_training_text,
    c.training_partner_uen, c.training_partner_name
  FROM (SELECT DISTINCT trainer_uuid, course_reference_number FROM trainers
        WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> '') p
  LEFT JOIN (SELECT course_reference_number, area_of_training_id, area_of_training_text FROM training_areas
QUALIFY row_number() OVER (
  PARTITION BY course_reference_number
  ORDER BY _accessed_at DESC, area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1) a ON p.course_reference_number = a.course_reference_number
  LEFT JOIN (SELECT DISTINCT course_reference_number, training_partner_uen, training_partner_name FROM courses
             WHERE training_partner_uen IS NOT NULL AND training_partner_name IS NOT NULL) c
    ON p.course_reference_number = c.course_reference_number),
counts AS (SELECT trainer_uuid, area_of_training_id, area_of_training_text,
    count(DISTINCT course_reference_number) AS count_by_area_of_training
  FROM bridge GROUP BY ALL),
primary_area AS (
  SELECT trainer_uuid, area_of_training_id AS primary_area_of_training_id,
    area_of_training_text AS primary_area_of_training_text FROM counts
  QUALIFY row_number() OVER (PARTITION BY trainer_uuid ORDER BY count_by_area_of_training DESC,
    area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST) = 1),
breakdown AS (
  SELECT trainer_uuid,
    list({'area_of_training_id': area_of_training_id, 'area_of_training_text': area_of_training_text,
          'count_by_area_of_training': count_by_area_of_training}
         ORDER BY area_of_training_id ASC NULLS FIRST, area_of_training_text ASC NULLS FIRST,
                  count_by_area_of_training ASC) AS areas_of_training,
    count(DISTINCT area_of_training_id) AS count_areas_of_training
  FROM counts GROUP BY trainer_uuid),
partners AS (
  SELECT trainer_uuid,
    list({'training_partner_uen': training_partner_uen, 'training_partner_name': training_partner_name}
         ORDER BY training_partner_uen ASC NULLS FIRST, training_partner_name ASC NULLS FIRST) AS training_partners,
    count(DISTINCT training_partner_uen) AS count_training_partners
  FROM (SELECT DISTINCT trainer_uuid, training_partner_uen, training_partner_name FROM bridge) GROUP BY trainer_uuid),
taught AS (
  SELECT trainer_uuid, count(DISTINCT course_reference_number) AS count_courses,
    list_sort(list_distinct(list(course_reference_number))) AS course_reference_numbers
  FROM bridge GROUP BY trainer_uuid),
yob AS (SELECT trainer_uuid, trainer_id_number AS n, CASE WHEN length(n) = 9 AND upper(substr(n, 1, 1)) = 'S' AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           AND try_cast(substr(n, 2, 2) AS INTEGER) >= 68 THEN '19' || substr(n, 2, 2)
      WHEN length(n) = 9 AND upper(substr(n, 1, 1)) = 'T' AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           THEN '20' || substr(n, 2, 2) END AS year_of_birth FROM profile)
SELECT p.trainer_uuid, p.trainer_id_number, p.trainer_id_type_code, p.trainer_name, p.emails,
  pa.training_partners, pa.count_training_partners, p.practice_areas, p.experiences,
  pr.primary_area_of_training_id, pr.primary_area_of_training_text, b.count_areas_of_training,
  b.areas_of_training, t.count_courses, p.count_course_runs, t.course_reference_numbers,
  y.year_of_birth, (SELECT CASE WHEN year_of_birth IS NOT NULL THEN CAST(2026 - CAST(year_of_birth AS INTEGER) AS VARCHAR)
      WHEN starts_with(n, 'S') AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           AND try_cast(substr(n, 2, 2) AS INTEGER) < 68 THEN CAST(2026 - 1967 AS VARCHAR) || ' or older'
      ELSE 'Unknown' END FROM (SELECT y.n AS n, y.year_of_birth AS year_of_birth)) AS age
FROM profile p
LEFT JOIN partners pa ON p.trainer_uuid = pa.trainer_uuid
LEFT JOIN primary_area pr ON p.trainer_uuid = pr.trainer_uuid
LEFT JOIN breakdown b ON p.trainer_uuid = b.trainer_uuid
LEFT JOIN taught t ON p.trainer_uuid = t.trainer_uuid
LEFT JOIN yob y ON p.trainer_uuid = y.trainer_uuid
ORDER BY b.count_areas_of_training DESC
