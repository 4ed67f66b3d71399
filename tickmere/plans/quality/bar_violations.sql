WITH typed AS (
    SELECT ticker, process_date, create_date,
           try_cast(COLUMNS('^(open|high|low|close|adjclose|volume)$') AS DECIMAL(38, 8))
    FROM stock_prices
), broken AS (
    SELECT *, unnest([
        if(ticker IS NULL, 'no_ticker', NULL),
        if(try_cast(process_date AS DATE) IS NULL OR NOT regexp_full_match(process_date, '\d{4}-\d\d-\d\d'), 'bad_date', NULL),
        if(list_count([open, high, low, close, adjclose, volume]) < 6, 'missing_value', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjclose <= 0, 'not_positive', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR open < low OR close > high OR close < low, 'outside_range', NULL)]) AS violation
    FROM typed
)
SELECT ticker, process_date, create_date, violation, count(*) AS n_rows
FROM broken WHERE violation IS NOT NULL
GROUP BY ALL
