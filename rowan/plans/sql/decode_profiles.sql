-- Profile-store writes parsed to sparse maps; malformed text or a repeated slot is invalid.
WITH writes AS (SELECT DISTINCT user_id, written_at, profile FROM profile_writes),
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
  FROM checked)
SELECT user_id, written_at, profile, features, valid FROM decoded
