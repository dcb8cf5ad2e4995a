-- One row per request id.
SELECT DISTINCT request_id, user_id, requested_at, received_at, source FROM score_requests
