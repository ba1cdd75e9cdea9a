-- Every unusable landed answer with the first reason that applies.
WITH checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM api_responses),
typed AS (
  SELECT *, valid_body IS NOT NULL AND json_type(valid_body) = 'OBJECT' AS is_object FROM checked),
facts AS (
  SELECT *,
    CASE WHEN is_object AND json_type(valid_body, '$.grouped.GroupID.groups') = 'ARRAY'
         THEN json_array_length(valid_body, '$.grouped.GroupID.groups') END AS n_groups,
    is_object AND json_exists(valid_body, '$.data') AS has_data
  FROM typed),
reasons AS (
  SELECT *, CASE
      WHEN status <> 200 THEN 'bad_status'
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT is_object THEN 'not_json'
      WHEN endpoint = 'listing' AND n_groups IS NULL THEN 'no_groups'
      WHEN endpoint = 'detail' AND NOT has_data THEN 'no_data'
      WHEN endpoint = 'listing' AND n_groups = 0 THEN 'end_of_crawl' END AS reason
  FROM facts),
bases AS (
  SELECT crawl_id, (min(start_row) // 24) * 24 AS base FROM api_responses WHERE endpoint = 'listing' GROUP BY crawl_id),
pages AS (
  SELECT r.*, b.base FROM reasons r JOIN bases b ON r.crawl_id = b.crawl_id
  WHERE r.endpoint = 'listing' AND r.start_row >= b.base AND (r.start_row - b.base) % 24 = 0
  QUALIFY row_number() OVER (PARTITION BY r.crawl_id, r.start_row ORDER BY r.response_id) = 1),
runs AS (
  SELECT *, (start_row - base) // 24 AS idx,
    count(*) FILTER (WHERE status = 200 AND coalesce(n_groups, 0) > 0)
      OVER (PARTITION BY crawl_id ORDER BY start_row) AS good_so_far
  FROM pages),
usable AS (
  SELECT response_id FROM runs WHERE status = 200 AND coalesce(n_groups, 0) > 0 AND good_so_far = idx + 1)
SELECT response_id, endpoint, crawl_id, start_row, course_reference_number, status, reason
FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, endpoint, crawl_id, start_row, course_reference_number, status, 'after_stop' AS reason
FROM reasons
WHERE reason IS NULL AND endpoint = 'listing' AND response_id NOT IN (SELECT response_id FROM usable)
