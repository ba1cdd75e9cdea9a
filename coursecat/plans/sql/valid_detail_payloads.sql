-- Status-200 detail answers whose body is a JSON object with a data key, and the kind of data.
WITH checked AS (
  SELECT response_id, course_reference_number, CASE WHEN json_valid(body) THEN body END AS valid_body
  FROM api_responses WHERE endpoint = 'detail' AND status = 200 AND body IS NOT NULL),
objects AS (
  SELECT * FROM checked WHERE valid_body IS NOT NULL AND json_type(valid_body) = 'OBJECT')
SELECT response_id, course_reference_number,
  CASE json_type(valid_body, '$.data') WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'other' END
    AS data_kind
FROM objects WHERE json_exists(valid_body, '$.data')
