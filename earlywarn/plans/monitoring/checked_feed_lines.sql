-- Feed lines with the reason, if any, to reject them. DuckDB's JSON reader is more lenient than the
-- standard about NaN, trailing commas and repeated fields; the parser's own tests cover those.
WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS event FROM transaction_feed),
typed AS (
    SELECT *,
        json_type(event, ['timestamp', 'customer_id', 'merchant_category', 'type']) AS text_types,
        json_type(event, ['amount', 'balance_after']) AS number_types,
        try_strptime(event ->> 'timestamp', '%Y-%m-%dT%H:%M:%SZ') AS utc_time
    FROM parsed
)
SELECT
    line_id,
    payload,
    event,
    utc_time,
    CASE
        WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN list_count(text_types || number_types) < 6 OR list_contains(text_types || number_types, 'NULL')
            THEN 'missing_field'
        WHEN NOT (text_types <@ ['VARCHAR'] AND number_types <@ ['BIGINT', 'UBIGINT', 'DOUBLE'])
            THEN 'wrong_type'
        WHEN strftime(utc_time, '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM (event ->> 'timestamp')
            THEN 'bad_timestamp'
    END AS reason
FROM typed
