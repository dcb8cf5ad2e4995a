-- Viewers whose trimmed, lower-cased occupation is in the vocabulary, with its line number.
WITH viewer AS (SELECT DISTINCT user_id, occupation FROM viewers)
SELECT v.user_id, oc.name AS occupation, CAST(oc.line AS INTEGER) AS code
FROM viewer v JOIN occupations oc ON lower(trim(oc.name)) = lower(trim(v.occupation))
