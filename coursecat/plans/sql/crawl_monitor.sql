-- Pages, failed pages, first failed offset, groups seen and fetch range per listing crawl.
WITH checked AS (
  SELECT crawl_id, start_row, fetched_at, status, body,
    CASE WHEN json_valid(body) THEN body END AS valid_body
  FROM api_responses WHERE endpoint = 'listing'),
pages AS (
  SELECT crawl_id, start_row, fetched_at,
    status <> 200 OR body IS NULL OR valid_body IS NULL OR json_type(valid_body) <> 'OBJECT' AS failed,
    coalesce(CASE WHEN json_type(valid_body, '$.grouped.GroupID.groups') = 'ARRAY'
                  THEN json_array_length(valid_body, '$.grouped.GroupID.groups') END, 0) AS n_groups
  FROM checked)
SELECT crawl_id, count(*) AS pages, count(*) FILTER (WHERE failed) AS failed_pages,
  min(start_row) FILTER (WHERE failed) AS first_failed_offset, sum(n_groups)::BIGINT AS groups_seen,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM pages GROUP BY crawl_id
