-- Rating validation: one row per distinct rating row with the first failing check.
WITH viewer AS (SELECT DISTINCT user_id, age, gender, occupation, zip FROM viewers),
norm AS (SELECT user_id, age, upper(trim(gender)) AS g, lower(trim(occupation)) AS o FROM viewer),
coded AS (SELECT norm.*, oc.line AS code FROM norm LEFT JOIN occupations oc ON lower(trim(oc.name)) = norm.o),
checks AS (SELECT *, coalesce(g IN ('M', 'F'), false) AS g_ok, code IS NOT NULL AS o_ok, age IS NOT NULL AS a_ok FROM coded),
status AS (
  SELECT user_id, age, CASE WHEN g_ok THEN g END AS gender, CASE WHEN o_ok THEN o END AS occupation,
         CAST(code AS INTEGER) AS occupation_code, g_ok AND o_ok AND a_ok AS valid,
         CASE WHEN NOT g_ok THEN 'gender' WHEN NOT o_ok THEN 'occupation' WHEN NOT a_ok THEN 'age' END AS reason
  FROM checks),
rows AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings),
checked AS (
  SELECT r.*,
    CASE WHEN r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 THEN 'rating'
         WHEN r.rated_at IS NULL THEN 'rated_at'
         WHEN r.user_id NOT IN (SELECT user_id FROM status WHERE valid) THEN 'user'
         WHEN r.item_id NOT IN (SELECT item_id FROM catalog) THEN 'item' END AS reason
  FROM rows r)
SELECT user_id, item_id, rating, rated_at, reason IS NULL AS valid, reason FROM checked
