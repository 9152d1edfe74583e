-- uses: stage_ticks, hourly_prices, data_quality
SELECT
    'stg_stock_prices' AS model, 'view' AS materialization, count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count, count(*) AS tick_count,
    min(recorded_at) AS first_time, max(recorded_at) AS last_time
FROM stage_ticks
UNION ALL
SELECT
    'fct_hourly_prices', 'table', count(*), count(DISTINCT symbol),
    coalesce(sum(update_count), 0)::BIGINT, min(hour), max(hour)
FROM hourly_prices
UNION ALL
SELECT
    'fct_data_quality', 'table', count(*), count(DISTINCT symbol),
    coalesce(sum(record_count), 0)::BIGINT, min(date), max(date)
FROM data_quality
