-- Birth year and age label (as of 2026-10-01) from each trainer's newest id number.
WITH attr AS (SELECT course_reference_number, course_run_id, trainer_uuid,
    first_value(trainer_id_number) OVER w AS trainer_id_number,
    first_value(trainer_id_type_code) OVER w AS trainer_id_type_code,
    first_value(trainer_name) OVER w AS trainer_name,
    trainer_email, trainer_practice_area, trainer_experience
  FROM trainers WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> ''
  WINDOW w AS (PARTITION BY trainer_uuid ORDER BY _accessed_at DESC, course_reference_number ASC NULLS FIRST, course_run_id ASC NULLS FIRST, trainer_id ASC NULLS FIRST, trainer_id_number ASC NULLS FIRST, trainer_id_type_code ASC NULLS FIRST, trainer_name ASC NULLS FIRST, trainer_email ASC NULLS FIRST, trainer_practice_area ASC NULLS FIRST, trainer_qualification_level ASC NULLS FIRST, trainer_experience ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ids AS (SELECT DISTINCT trainer_uuid, trainer_id_number AS n FROM attr),
yob AS (SELECT trainer_uuid, n, CASE WHEN length(n) = 9 AND upper(substr(n, 1, 1)) = 'S' AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           AND try_cast(substr(n, 2, 2) AS INTEGER) >= 68 THEN '19' || substr(n, 2, 2)
      WHEN length(n) = 9 AND upper(substr(n, 1, 1)) = 'T' AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           THEN '20' || substr(n, 2, 2) END AS year_of_birth FROM ids)
SELECT trainer_uuid, n AS trainer_id_number, year_of_birth, CASE WHEN year_of_birth IS NOT NULL THEN CAST(2026 - CAST(year_of_birth AS INTEGER) AS VARCHAR)
      WHEN starts_with(n, 'S') AND regexp_matches(substr(n, 2, 2), '^[0-9]{2}$')
           AND try_cast(substr(n, 2, 2) AS INTEGER) < 68 THEN CAST(2026 - 1967 AS VARCHAR) || ' or older'
      ELSE 'Unknown' END AS age FROM yob
