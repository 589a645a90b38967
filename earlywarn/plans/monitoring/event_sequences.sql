-- The orders in which the jobs apply events. Within a sequence, a smaller turn comes first.
-- uses: parse_transaction_feed
WITH feed AS (SELECT line_id AS event_id, * EXCLUDE (line_id) FROM parse_transaction_feed)
SELECT 'arrival' AS sequence, event_id AS turn, * FROM bank_transactions
UNION ALL BY NAME
SELECT 'time' AS sequence, rank() OVER (ORDER BY event_time, event_id) AS turn, * FROM bank_transactions
UNION ALL BY NAME
SELECT 'clean' AS sequence, rank() OVER (ORDER BY event_time, event_id) AS turn, *
FROM (SELECT min(event_id) AS event_id, * EXCLUDE (event_id) FROM bank_transactions GROUP BY ALL)
UNION ALL BY NAME
SELECT 'feed' AS sequence, event_id AS turn, * FROM feed
UNION ALL BY NAME
SELECT 'warm' AS sequence, rank() OVER (ORDER BY is_live, event_id) AS turn, *
FROM (SELECT false AS is_live, * FROM bank_transactions UNION ALL SELECT true, * FROM feed)
