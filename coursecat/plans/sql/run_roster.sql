-- Per run: sorted distinct uuids with NULL shown as blank, and distinct non-NULL count.
SELECT course_run_id, list_sort(list_distinct(list(coalesce(trainer_uuid, '')))) AS trainer_uuids,
  count(DISTINCT trainer_uuid) AS count_trainers_with_info
FROM trainers GROUP BY course_run_id
