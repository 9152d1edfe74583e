-- uses: ticks_of_both_runs as bar_ticks, hourly_bars
WITH yesterday AS (
    SELECT * REPLACE (substr(symbol, 2) AS symbol) FROM hourly_bars WHERE starts_with(symbol, 'y')
), today AS (
    SELECT * REPLACE (substr(symbol, 2) AS symbol) FROM hourly_bars WHERE starts_with(symbol, 't')
), differing AS (
    SELECT *, ['delete', 'update_before'] AS names FROM (FROM yesterday EXCEPT FROM today)
    UNION ALL
    SELECT *, ['insert', 'update_after'] FROM (FROM today EXCEPT FROM yesterday)
)
SELECT
    symbol, hour, names[count(*) OVER (PARTITION BY symbol, hour)] AS change_type,
    * EXCLUDE (symbol, hour, names)
FROM differing
