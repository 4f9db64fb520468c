-- Each distinct response, and whether it can be used.
SELECT DISTINCT *,
    coalesce(http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
        AS is_good
FROM api_responses
