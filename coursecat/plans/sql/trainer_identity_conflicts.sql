-- Identified trainers whose id number or name differs between rows, NULL counted as a value.
SELECT trainer_uuid,
  count(DISTINCT trainer_id_number) + max(CASE WHEN trainer_id_number IS NULL THEN 1 ELSE 0 END) AS id_numbers,
  count(DISTINCT trainer_name) + max(CASE WHEN trainer_name IS NULL THEN 1 ELSE 0 END) AS names,
  count(*) AS rows
FROM trainers WHERE trainer_uuid IS NOT NULL AND trainer_uuid <> ''
GROUP BY trainer_uuid
HAVING id_numbers > 1 OR names > 1
