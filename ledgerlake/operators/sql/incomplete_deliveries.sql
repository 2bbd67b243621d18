-- Expected files that never arrived, and files in which line numbers are missing.
WITH delivered AS (
    SELECT src_file, batch_no, line_no FROM txn_changes UNION ALL SELECT src_file, batch_no, line_no FROM merchant_changes
), files AS (
    SELECT src_file, min(batch_no) AS batch_no, max(line_no) - count(DISTINCT line_no) AS missing_lines FROM delivered GROUP BY src_file
), expected AS (
    SELECT batch_no, replace(replace(pattern, '{node}', node), '{b}', CAST(batch_no AS VARCHAR)) AS src_file
    FROM (SELECT DISTINCT regexp_extract(src_file, '/(node[0-9]+)/', 1) AS node FROM delivered WHERE regexp_matches(src_file, '/node[0-9]+/'))
    CROSS JOIN (SELECT unnest(range(min(batch_no), max(batch_no) + 1)) AS batch_no FROM delivered)
    CROSS JOIN (VALUES ('incoming/transactions/{node}/batch{b}_new.jsonl'), ('incoming/transactions/{node}/batch{b}_upd.jsonl'),
                       ('incoming/transactions/{node}/batch{b}_del.jsonl'), ('incoming/merchants/{node}/batch{b}.jsonl')) AS p(pattern)
)
SELECT src_file, batch_no, 'missing_lines' AS problem, missing_lines FROM files WHERE missing_lines > 0
UNION ALL
SELECT src_file, batch_no, 'missing_file', NULL FROM expected WHERE src_file NOT IN (SELECT src_file FROM files)
