-- Rows that lose a user's id, by table and by day or delivered file.
WITH lines AS (
    SELECT src_file, line, ltrim(trim(line, E' \t\r\n'), chr(65279)) AS object FROM txn_raw_lines
), held AS (
    SELECT 'txn_state' AS source, strftime(event_time, '%Y-%m-%d') AS place FROM txn_state WHERE user_id = 'u_0007919'
    UNION ALL
    SELECT 'txn_changes', src_file FROM txn_changes WHERE user_id = 'u_0007919'
    UNION ALL
    SELECT 'txn_raw_lines', src_file FROM lines
    WHERE CASE WHEN json_valid(object) AND object LIKE '{%' THEN json_extract_string(object, '$.user_id') = 'u_0007919'
               ELSE contains(line, 'u_0007919') END
)
SELECT source, place, count(*) AS changed_rows FROM held GROUP BY source, place
