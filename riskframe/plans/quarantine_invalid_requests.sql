-- Distinct requests whose body is not a feature record, with the first reason that applies.
WITH r AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
c AS (SELECT request_id, received_at,
  CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
       WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'OBJECT' OR json_extract(body, '$.features') IS NULL THEN 'no_features'
       WHEN json_type(body, '$.features') <> 'OBJECT' THEN 'features_not_object' END AS reason FROM r)
SELECT request_id, received_at, reason FROM c WHERE reason IS NOT NULL
