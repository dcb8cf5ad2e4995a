-- Rendering the current publishes' nodes gives back each tree's published record text.
WITH cur AS (SELECT model_id, max(published_at) AS published_at FROM tree_records GROUP BY model_id)
SELECT DISTINCT t.model_id, t.tree_id, t.record FROM tree_records t JOIN cur USING (model_id, published_at)
