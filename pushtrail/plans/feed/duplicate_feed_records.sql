-- Records repeating the key and body of an earlier record (null equals null), with the first seq.
SELECT seq, first_seq FROM (
    SELECT seq, min(seq) OVER (PARTITION BY routing_key, body) AS first_seq FROM feed_records
) WHERE seq > first_seq
