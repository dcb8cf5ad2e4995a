-- Age, gender code and occupation code slots of every valid viewer.
WITH viewer AS (SELECT DISTINCT user_id, age, gender, occupation, zip FROM viewers),
norm AS (SELECT user_id, age, upper(trim(gender)) AS g, lower(trim(occupation)) AS o FROM viewer),
coded AS (SELECT norm.*, oc.line AS code FROM norm LEFT JOIN occupations oc ON lower(trim(oc.name)) = norm.o),
checks AS (SELECT *, coalesce(g IN ('M', 'F'), false) AS g_ok, code IS NOT NULL AS o_ok, age IS NOT NULL AS a_ok FROM coded),
status AS (
  SELECT user_id, age, CASE WHEN g_ok THEN g END AS gender, CASE WHEN o_ok THEN o END AS occupation,
         CAST(code AS INTEGER) AS occupation_code, g_ok AND o_ok AND a_ok AS valid,
         CASE WHEN NOT g_ok THEN 'gender' WHEN NOT o_ok THEN 'occupation' WHEN NOT a_ok THEN 'age' END AS reason
  FROM checks)
SELECT user_id, 1699 AS slot, CAST(age AS DOUBLE) AS value FROM status WHERE valid
UNION ALL
SELECT user_id, 1700, CASE gender WHEN 'M' THEN 0.0 ELSE 1.0 END FROM status WHERE valid
UNION ALL
SELECT user_id, 1701, CAST(occupation_code AS DOUBLE) FROM status WHERE valid
