SELECT replace(regexp_replace(leaf.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
    CASE leaf.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT response_id) AS responses, count(*) AS occurrences,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {{_responses}}, json_tree(CASE WHEN is_good THEN body END) AS leaf
WHERE leaf.type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
