WITH requests AS (
    SELECT request_id, coalesce(price_interval, '1d') AS unit,
           [CASE WHEN text IS NULL THEN requested_at::DATE
                 WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END
            FOR text IN [start_date, end_date]] AS days,
           CASE WHEN days[1] IS NULL OR days[2] IS NULL THEN 'unreadable_date'
                WHEN days[1] > days[2] THEN 'reversed_range'
                WHEN unit NOT IN ('1d', '1wk', '1mo') THEN 'unknown_interval' END AS fault,
           CASE WHEN tickers IS NOT NULL THEN tickers
                WHEN ticker = 'default' THEN (SELECT list(companies.ticker) FROM companies)
                ELSE [ticker] END AS entries
    FROM ticker_requests
), asked AS (
    SELECT DISTINCT request_id, days, unnest(entries) AS ticker FROM requests WHERE fault IS NULL
), served AS (
    SELECT * FROM asked SEMI JOIN dated_rows ON dated_rows.ticker = asked.ticker AND process_date BETWEEN days[1] AND days[2]
), counted AS (
    SELECT request_id, fault,
           (SELECT count(*) FROM asked WHERE asked.request_id = requests.request_id) AS n_tickers,
           (SELECT count(*) FROM served WHERE served.request_id = requests.request_id) AS n_served
    FROM requests
)
SELECT request_id,
       coalesce(fault, CASE n_served WHEN 0 THEN 'no_bars' WHEN n_tickers THEN 'complete' ELSE 'partial' END) AS status,
       n_tickers, n_served
FROM counted
