-- Genre affinity: sum(rating x flag) / all the user's clean ratings, printf-rounded to 2 decimals.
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
rc AS (SELECT l.user_id, l.rating, c.genre_flags FROM latest l JOIN catalog c USING (item_id)),
g AS (SELECT rc.user_id, gi - 1 AS genre, rc.rating * rc.genre_flags[gi] AS w FROM rc, range(1, 20) t(gi)),
n AS (SELECT user_id, count(*) AS n FROM latest GROUP BY user_id),
sums AS (SELECT user_id, genre, sum(w) AS s FROM g GROUP BY user_id, genre)
SELECT s.user_id, CAST(s.genre AS INTEGER) AS genre, CAST(printf('%.2f', s.s / n.n) AS DOUBLE) AS affinity
FROM sums s JOIN n USING (user_id)
