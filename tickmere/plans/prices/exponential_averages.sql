SELECT ticker, process_date, adjclose,
       list_reduce(so_far, lambda average, price: average + 2 / 13 * (price - average)) AS ema_12,
       list_reduce(so_far, lambda average, price: average + 2 / 27 * (price - average)) AS ema_26,
       ema_12 / ema_26 AS trend
FROM (SELECT *, list(price) OVER (PARTITION BY ticker ORDER BY process_date) AS so_far FROM closes)
