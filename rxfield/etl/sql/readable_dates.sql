-- Each date text of the deliveries that is a real date in one of the two accepted formats.
SELECT text, try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS day
FROM (
    SELECT call_date AS text FROM calls_export
    UNION SELECT call_date FROM calls_feed
    UNION SELECT call_date FROM calls_manual
    UNION SELECT month FROM rx_export
    UNION SELECT month FROM rx_corrections
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND day >= DATE '0001-01-01'
