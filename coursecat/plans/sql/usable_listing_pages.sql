-- Pages of each crawl accepted from offset 0 up to the first missing, failed or empty page.
WITH checked AS (
  SELECT crawl_id, start_row, response_id, status, body,
    CASE WHEN json_valid(body) THEN body END AS valid_body
  FROM api_responses WHERE endpoint = 'listing' AND start_row >= 0 AND start_row % 24 = 0),
pages AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY crawl_id, start_row ORDER BY response_id) = 1),
facts AS (
  SELECT crawl_id, start_row, start_row // 24 AS idx, response_id,
    CASE WHEN json_type(valid_body) = 'OBJECT' AND json_type(valid_body, '$.grouped.GroupID.groups') = 'ARRAY'
         THEN json_array_length(valid_body, '$.grouped.GroupID.groups') END AS n_groups,
    status
  FROM pages),
judged AS (
  SELECT *, status = 200 AND coalesce(n_groups, 0) > 0 AS good FROM facts),
runs AS (
  SELECT *, count(*) FILTER (WHERE good) OVER (PARTITION BY crawl_id ORDER BY idx) AS good_so_far FROM judged)
SELECT crawl_id, start_row, response_id, n_groups::BIGINT AS n_groups
FROM runs WHERE good AND good_so_far = idx + 1
