-- The clocks go back on November's first Sunday and forward on March's second.
WITH judged AS (
    SELECT *,
        list_bool_or([
            month(t) = 11 AND day(t) <= 7 AND isodow(t) = 7 AND hour(t) = 1
            FOR t IN [started_at_local, ended_at_local]
        ]) AS repeated,
        list_bool_or([
            month(t) = 3 AND day(t) BETWEEN 8 AND 14 AND isodow(t) = 7 AND hour(t) = 2
            FOR t IN [started_at_local, ended_at_local]
        ]) AS skipped
    FROM trips_enriched
    WHERE duration_minutes IS NOT NULL
)
SELECT started_date_local, count(*) AS trips_cnt,
    count(*) FILTER (is_dst_adjusted) AS adjusted_cnt,
    count(*) FILTER (duration_minutes < 0) AS negative_cnt,
    count(*) FILTER (repeated AND NOT is_dst_adjusted) AS ambiguous_cnt,
    count(*) FILTER (skipped) AS skipped_cnt
FROM judged
GROUP BY started_date_local
HAVING adjusted_cnt + negative_cnt + ambiguous_cnt + skipped_cnt > 0
