-- uses: stage_ticks, return_correlations
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM return_correlations
    WHERE correlation >= 0.5
), reached (symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM stage_ticks
    UNION
    SELECT r.symbol, partner FROM reached r JOIN links l ON l.symbol = r.member
)
SELECT
    symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reached r
GROUP BY symbol
