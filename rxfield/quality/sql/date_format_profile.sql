-- The raw calls and prescriptions by the form of their date.
SELECT table_name,
       CASE WHEN text IS NULL THEN 'missing' WHEN day IS NULL THEN 'bad'
            WHEN text LIKE '%/%' THEN 'us' ELSE 'iso' END AS date_form,
       count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'calls' AS table_name, call_date AS text FROM calls_export
    UNION ALL
    SELECT 'rx', month FROM rx_export
)
LEFT JOIN readable_dates USING (text)
GROUP BY ALL
