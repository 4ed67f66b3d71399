SELECT ticker, count(*) AS n_returns,
       if(min(market) < max(market), regr_slope(r, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(r, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(r) < max(r), corr(r, market), NULL) AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY process_date) AS market FROM log_returns)
GROUP BY ticker HAVING count(*) >= 30
