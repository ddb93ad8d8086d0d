WITH judged AS (
    SELECT station_id, valid_from, valid_to,
        lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from, valid_to)
            AS next_valid_from,
        CASE WHEN valid_to < valid_from THEN 'inverted' WHEN valid_to = valid_from THEN 'empty'
            WHEN valid_to > next_valid_from THEN 'overlap' END AS problem
    FROM stored_station_versions
)
SELECT station_id, strftime(timezone('UTC', COLUMNS('valid')), '%Y-%m-%d %H:%M:%S'), problem
FROM judged
WHERE problem IS NOT NULL
