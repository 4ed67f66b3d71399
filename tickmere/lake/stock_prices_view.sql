WITH typed AS (
    SELECT process_date AS day, ticker, try_cast(COLUMNS('^(open|high|low|close|adjclose|volume)$') AS DECIMAL(38, 8)),
           lag(try_cast(raw.adjclose AS DECIMAL(38, 8))) OVER (
               PARTITION BY ticker
               ORDER BY process_date, raw.adjclose, raw.open, raw.high, raw.low, raw.close, raw.volume) AS previous
    FROM (SELECT DISTINCT * EXCLUDE (create_date) FROM stock_prices) AS raw
)
SELECT day AS process_date, open, high, low, close, adjclose,
       adjclose::DOUBLE / nullif(previous, 0)::DOUBLE AS adjclose_growth, volume, ticker, security, sec_filings,
       gics_sector, gics_sub_industry, headquarters_location, date_first_added, cik, founded
FROM typed LEFT JOIN ticker_summary ON symbol = ticker
