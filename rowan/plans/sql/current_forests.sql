-- Current publish of each model, its tree count, earlier publishes and trees found only in earlier ones.
WITH trees AS (SELECT DISTINCT model_id, published_at, tree_id FROM tree_records),
cur AS (SELECT model_id, max(published_at) AS cur_at FROM trees GROUP BY model_id),
per_tree AS (
  SELECT t.model_id, t.tree_id,
         bool_or(t.published_at = c.cur_at) AS in_cur, bool_or(t.published_at <> c.cur_at) AS in_old
  FROM trees t JOIN cur c USING (model_id) GROUP BY t.model_id, t.tree_id)
SELECT c.model_id, c.cur_at AS published_at,
  CAST((SELECT count(*) FROM per_tree p WHERE p.model_id = c.model_id AND p.in_cur) AS INTEGER) AS num_trees,
  CAST((SELECT count(DISTINCT published_at) FROM trees t WHERE t.model_id = c.model_id AND t.published_at < c.cur_at) AS INTEGER) AS superseded,
  CAST((SELECT count(*) FROM per_tree p WHERE p.model_id = c.model_id AND p.in_old AND NOT p.in_cur) AS INTEGER) AS stale_trees
FROM cur c
