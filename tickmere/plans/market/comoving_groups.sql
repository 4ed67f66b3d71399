WITH RECURSIVE links AS (
    FROM industry_pairs WHERE correlation >= 0.75
), reached(ticker, other) AS (
    SELECT ticker, ticker FROM links
    UNION
    SELECT reached.ticker, peer FROM reached JOIN links ON links.ticker = other
)
SELECT ticker, gics_sub_industry, min(other) AS group_ticker, count(*) AS group_size, n_links
FROM reached JOIN (SELECT ticker, gics_sub_industry, count(*) AS n_links FROM links GROUP BY ALL) USING (ticker)
GROUP BY ALL
