-- Leaves of the current publishes with their class index decoded by that publish's label map.
WITH recs AS (SELECT DISTINCT ON (model_id, published_at, tree_id) model_id, published_at, tree_id, record FROM tree_records),
raw AS (
  SELECT model_id, published_at, tree_id,
         unnest(regexp_extract_all(record, ',(\.[lr]*),(numeric|categoric|leaf),([^,]+),(?:stats,)?([^,]+)', 1)) AS path,
         unnest(regexp_extract_all(record, ',(\.[lr]*),(numeric|categoric|leaf),([^,]+),(?:stats,)?([^,]+)', 2)) AS kind,
         unnest(regexp_extract_all(record, ',(\.[lr]*),(numeric|categoric|leaf),([^,]+),(?:stats,)?([^,]+)', 3)) AS a,
         unnest(regexp_extract_all(record, ',(\.[lr]*),(numeric|categoric|leaf),([^,]+),(?:stats,)?([^,]+)', 4)) AS b
  FROM recs),
nodes AS (
  SELECT model_id, published_at, tree_id, path, kind,
         CASE WHEN kind <> 'leaf' THEN CAST(a AS INTEGER) END AS feature,
         CASE WHEN kind = 'numeric' THEN CAST(b AS DOUBLE) END AS threshold,
         CASE WHEN kind = 'categoric' THEN list_transform(string_split(b, ':'), lambda x: CAST(x AS DOUBLE)) END AS left_categories,
         CASE WHEN kind = 'leaf' THEN CAST(a AS DOUBLE) END AS prediction,
         CASE WHEN kind = 'leaf' THEN list_transform(string_split(b, ':'), lambda x: CAST(x AS DOUBLE)) END AS stats
  FROM raw),
cur AS (SELECT model_id, max(published_at) AS published_at FROM tree_records GROUP BY model_id),
current_nodes AS (SELECT n.* FROM nodes n JOIN cur USING (model_id, published_at))
SELECT n.model_id, n.tree_id, n.path, CAST(n.prediction AS INTEGER) AS class_index, m.label
FROM current_nodes n JOIN label_maps m
  ON m.model_id = n.model_id AND m.published_at = n.published_at AND m.label_index = CAST(n.prediction AS INTEGER)
WHERE n.kind = 'leaf'
