SELECT coalesce(v.run_id, p.run_id) AS run_id, coalesce(v.ticker, p.ticker) AS ticker, v.response_id AS valuation_id,
       p.response_id AS price_id, v.fetched_at AS valuation_at, p.fetched_at AS price_at,
       if(p.response_id IS NULL, NULL, coalesce(len(p.bars), 0))::INT AS n_bars
FROM (FROM valuation_responses WHERE error_text IS NULL) AS v
FULL JOIN (FROM price_responses WHERE error_text IS NULL) AS p
       ON v.run_id = p.run_id AND v.ticker = p.ticker
      AND abs(epoch_us(v.fetched_at) - epoch_us(p.fetched_at)) <= 3600000000
