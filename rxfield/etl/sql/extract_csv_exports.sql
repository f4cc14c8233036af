-- Each data line with its typed fields, or with none if it is malformed.
WITH layouts(file_name, names) AS (
    VALUES ('reps', ['rep_id', 'rep_name', 'region', 'quarterly_quota']),
           ('hcps', ['hcp_id', 'specialty', 'region', 'potential_score', 'assigned_rep_id']),
           ('calls', ['call_id', 'rep_id', 'hcp_id', 'call_date', 'channel']),
           ('rx', ['rx_id', 'hcp_id', 'product', 'month', 'trx', 'nrx'])
), lines AS (
    SELECT line_no, file_name, names,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
               AND len(fields) = len(names) AS well_formed
    FROM export_lines
    JOIN layouts USING (file_name)
    WHERE line_text NOT IN ('', array_to_string(names, ','))
), cells AS (
    SELECT line_no, file_name, well_formed, names[i] AS name, fields[i] AS field,
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM lines)
), checked AS (
    SELECT line_no, file_name,
           bool_and(well_formed AND CASE
               WHEN value IS NULL THEN true
               WHEN suffix(name, '_id') THEN regexp_full_match(value, '-?\d+(\.0+)?')
                   AND try_cast(split_part(value, '.', 1) AS BIGINT) IS NOT NULL
               WHEN name IN ('quarterly_quota', 'potential_score', 'trx', 'nrx')
                   THEN regexp_full_match(value, '-?\d+(\.\d+)?')
               ELSE true
           END) AS accepted,
           map_from_entries(list((name, if(suffix(name, '_id'), split(value, '.')[1], value))))
               AS raw
    FROM cells
    GROUP BY ALL
)
SELECT line_no, file_name, accepted, v['rep_id']::BIGINT AS rep_id, v['rep_name'] AS rep_name,
       v['region'] AS region, v['quarterly_quota']::DOUBLE AS quarterly_quota,
       v['hcp_id']::BIGINT AS hcp_id, v['specialty'] AS specialty,
       v['potential_score']::DOUBLE AS potential_score,
       v['assigned_rep_id']::BIGINT AS assigned_rep_id, v['call_id']::BIGINT AS call_id,
       v['call_date'] AS call_date, v['channel'] AS channel, v['rx_id']::BIGINT AS rx_id,
       v['product'] AS product, v['month'] AS month,
       v['trx']::DOUBLE AS trx, v['nrx']::DOUBLE AS nrx
FROM (SELECT *, if(accepted, raw, NULL) AS v FROM checked)
