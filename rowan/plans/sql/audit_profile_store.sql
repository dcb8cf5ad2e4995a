-- For each slot, how many users have equal and unequal values in their stored and computed profiles.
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
writes AS (SELECT DISTINCT user_id, written_at, profile FROM profile_writes),
parsed AS (
  SELECT user_id, written_at, profile,
         list_transform(string_split(profile, ','), lambda e: trim(e)) AS entries
  FROM writes),
checked AS (
  SELECT *,
    CASE WHEN profile IS NULL THEN false
         WHEN profile = '' THEN true
         ELSE list_bool_and(list_transform(entries, lambda e: regexp_full_match(e, '[0-9]+:-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?')))
              AND list_bool_and(list_transform(entries, lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER) IS NOT NULL))
              AND len(list_distinct(list_transform(entries, lambda e: TRY_CAST(split_part(e, ':', 1) AS INTEGER))))
                  = len(entries)
    END AS valid
  FROM parsed),
decoded AS (
  SELECT user_id, written_at, profile, valid,
    CASE WHEN profile = '' THEN MAP {}::MAP(INTEGER, DOUBLE)
         WHEN valid THEN map_from_entries(list_transform(entries,
              lambda e: {'k': CAST(split_part(e, ':', 1) AS INTEGER), 'v': CAST(split_part(e, ':', 2) AS DOUBLE)}))
    END AS features
  FROM checked),
stored AS (
  SELECT user_id, features FROM decoded WHERE valid
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, profile DESC) = 1),
sides AS (
  SELECT user_id, unnest(map_entries(features), recursive := true), 'stored' AS side FROM stored
  WHERE user_id IN (SELECT user_id FROM profiles)
  UNION ALL
  SELECT user_id, unnest(map_entries(features), recursive := true), 'computed' AS side FROM profiles
  WHERE user_id IN (SELECT user_id FROM stored)),
slots AS (
  SELECT user_id, key AS slot, coalesce(max(value) FILTER (side = 'stored'), 0) AS s,
         coalesce(max(value) FILTER (side = 'computed'), 0) AS c
  FROM sides GROUP BY ALL)
SELECT slot, count(*) FILTER (s = c) AS equal, count(*) FILTER (s <> c AND s <> 0 AND c <> 0) AS different,
       count(*) FILTER (c = 0) AS stored_only, count(*) FILTER (s = 0) AS computed_only
FROM slots WHERE s <> 0 OR c <> 0 GROUP BY slot
