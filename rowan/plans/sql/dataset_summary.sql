-- Per target item: examples, train and test rows of the seeded hash split, and vector width.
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
rc AS (SELECT l.user_id, l.item_id, l.rating, c.genre_flags FROM latest l JOIN catalog c USING (item_id)),
agg AS (
  SELECT user_id, count(*) AS n,
         list({'k': CAST(item_id - 1 AS INTEGER), 'v': CAST(rating AS DOUBLE)}) AS rated
  FROM rc GROUP BY user_id),
sums AS (
  SELECT rc.user_id, gi - 1 AS genre, sum(rc.rating * rc.genre_flags[gi]) AS s
  FROM rc, range(1, 20) t(gi) GROUP BY ALL),
aff AS (
  SELECT s.user_id,
         list({'k': CAST(1800 + s.genre AS INTEGER), 'v': CAST(printf('%.2f', s.s / a.n) AS DOUBLE)} ORDER BY s.genre) AS entries
  FROM sums s JOIN agg a USING (user_id) GROUP BY s.user_id),
profiles AS (
  SELECT v.user_id,
         map_from_entries(list_sort(
           coalesce(a.rated, []) ||
           [{'k': 1699, 'v': CAST(v.age AS DOUBLE)},
            {'k': 1700, 'v': CASE v.gender WHEN 'M' THEN 0.0 ELSE 1.0 END},
            {'k': 1701, 'v': CAST(v.occupation_code AS DOUBLE)}] ||
           CASE WHEN a.n >= 1 THEN [{'k': 1799, 'v': CAST(a.n AS DOUBLE)}] || f.entries ELSE [] END
         )) AS features
  FROM status v LEFT JOIN agg a USING (user_id) LEFT JOIN aff f USING (user_id)
  WHERE v.valid),
examples AS (
  SELECT l.item_id, l.user_id, CAST(l.rating AS DOUBLE) AS label,
         map_from_entries(list_filter(map_entries(p.features), lambda e: e.key <> l.item_id - 1)) AS features
  FROM latest l JOIN profiles p USING (user_id)),
sided AS (
  SELECT item_id, features,
    CASE WHEN ((x * x % 2147483647) * (x * x % 2147483647) % 2147483647) * x % 2147483647 < CAST(floor(0.2 * 2147483647) AS BIGINT)
         THEN 'test' ELSE 'train' END AS side
  FROM (SELECT *, ((user_id % 2147483647) * 1000000007::BIGINT + (item_id % 2147483647) * 998244353::BIGINT + 12345::BIGINT * 754974721::BIGINT) % 2147483647 AS x FROM examples WHERE item_id BETWEEN 1 AND 20))
SELECT item_id, count(*) AS rows, count(*) FILTER (WHERE side = 'train') AS train_rows,
       count(*) FILTER (WHERE side = 'test') AS test_rows,
       CAST(max(coalesce(list_max(map_keys(features)) + 1, 0)) AS INTEGER) AS width
FROM sided GROUP BY item_id
