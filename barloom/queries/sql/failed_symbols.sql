-- uses: validate_responses
SELECT u.symbol,
    count(v.response_id) AS responses,
    coalesce(arg_max(status, v.response_id), 'not_asked') AS last_status,
    arg_max(fetched_at, v.response_id) AS last_fetched_at
FROM (SELECT DISTINCT symbol FROM symbol_universe) u
LEFT JOIN validate_responses v ON v.symbol = u.symbol
LEFT JOIN provider_responses p ON p.response_id = v.response_id
GROUP BY u.symbol
HAVING count(*) FILTER (status = 'ok') = 0
