-- Answers per endpoint, crawl and status.
SELECT endpoint, crawl_id, status, count(*) AS responses, count(*) FILTER (WHERE body IS NULL) AS null_bodies,
  count(DISTINCT CASE WHEN endpoint = 'listing' THEN CAST(start_row AS VARCHAR) ELSE course_reference_number END)
    AS distinct_keys,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY ALL
