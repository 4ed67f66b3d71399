WITH RECURSIVE filings AS (
    SELECT DISTINCT symbol, cells[8] AS cik FROM member_rows WHERE symbol IS NOT NULL
), reached(symbol, other) AS (
    SELECT symbol, symbol FROM filings
    UNION
    SELECT reached.symbol, b.symbol
    FROM reached JOIN filings AS a ON a.symbol = reached.other JOIN filings AS b ON b.cik = a.cik
)
SELECT reached.symbol, min(other) AS company, count(DISTINCT other) AS n_symbols, count(DISTINCT cik) AS n_ciks
FROM reached JOIN filings ON filings.symbol = other
GROUP BY reached.symbol
