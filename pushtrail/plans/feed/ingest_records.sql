-- The feed exactly as stored.
SELECT seq, arrival_ts, routing_key, body FROM feed_records
