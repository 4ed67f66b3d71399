SELECT gics_sector, date_trunc('week', process_date)::DATE AS week_start, count(*) AS n_bars,
       count(DISTINCT ticker) AS n_tickers, sum(close::DOUBLE * volume::DOUBLE) AS turnover
FROM bars LEFT JOIN companies USING (ticker) WHERE close > 0 AND volume >= 0
GROUP BY ALL
