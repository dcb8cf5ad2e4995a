-- Repeatable 80/20 split of target-item examples by an arithmetic hash of seed 12345, item and user.
WITH viewer AS (SELECT DISTINCT user_id, age, gender, occupation, zip FROM viewers),
norm AS (SELECT user_id, age, upper(trim(gender)) AS g, lower(trim(occupation)) AS o FROM viewer),
coded AS (SELECT norm.*, oc.line AS code FROM norm LEFT JOIN occupations oc ON lower(trim(oc.name)) = norm.o),
checks AS (SELECT *, coalesce(g IN ('M', 'F'), false) AS g_ok, code IS NOT NULL AS o_ok, age IS NOT NULL AS a_ok FROM coded),
status AS (
  SELECT user_id, age, CASE WHEN g_ok THEN g END AS gender, CASE WHEN o_ok THEN o END AS occupation,
         CAST(code AS INTEGER) AS occupation_code, g_ok AND o_ok AND a_ok AS valid,
         CASE WHEN NOT g_ok THEN 'gender' WHEN NOT o_ok THEN 'occupation' WHEN NOT a_ok THEN 'age' END AS reason
  FROM checks),
ok AS (
  SELECT * FROM ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
    AND item_id IN (SELECT item_id FROM catalog)
    AND user_id IN (SELECT user_id FROM status WHERE valid)),
latest AS (
  SELECT user_id, item_id, rating, rated_at FROM ok
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1),
examples AS (
  SELECT l.item_id, l.user_id FROM latest l WHERE l.item_id BETWEEN 1 AND 20)
SELECT item_id, user_id,
  CASE WHEN ((x * x % 2147483647) * (x * x % 2147483647) % 2147483647) * x % 2147483647 < CAST(floor(0.2 * 2147483647) AS BIGINT)
       THEN 'test' ELSE 'train' END AS side
FROM (SELECT *, ((user_id % 2147483647) * 1000000007::BIGINT + (item_id % 2147483647) * 998244353::BIGINT + 12345::BIGINT * 754974721::BIGINT) % 2147483647 AS x FROM examples)
