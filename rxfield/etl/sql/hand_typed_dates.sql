-- Each date text of the call log and the call sheets, in the first spelling that gives a real date.
WITH spellings(preference, pattern, year_at, month_at, day_at) AS (
    VALUES (1, '(\d{4})-(\d\d?)-(\d\d?)(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?', 1, 2, 3),
           (2, '(\d{4})/(\d\d?)/(\d\d?)', 1, 2, 3),
           (3, '(\d{4})(\d\d)(\d\d)', 1, 2, 3),
           (4, '(\d\d?)/(\d\d?)/(\d{4})', 3, 1, 2),
           (5, '(\d\d?)/(\d\d?)/(\d{4})', 3, 2, 1),
           (6, '(\d\d?) ([A-Za-z]{3}) (\d{4})', 3, 2, 1),
           (7, '([A-Za-z]{3}) (\d\d?), (\d{4})', 3, 1, 2)
), texts AS (
    SELECT call_date FROM calls_export UNION SELECT call_date FROM calls_manual
), readings AS (
    SELECT call_date, preference,
           split(regexp_replace(trim(call_date, ' '), pattern, '\1 \2 \3'), ' ') AS parts,
           try_strptime(
               concat_ws(' ', parts[year_at], parts[month_at], parts[day_at]),
               ['%Y %m %d', '%Y %b %d']
           )::DATE AS day
    FROM texts
    JOIN spellings ON regexp_full_match(trim(call_date, ' '), pattern)
)
SELECT call_date, arg_min(day, preference) AS day, count(DISTINCT readings.day) > 1 AS is_ambiguous
FROM readings
WHERE day >= DATE '0001-01-01'
GROUP BY call_date
