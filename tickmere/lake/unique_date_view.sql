SELECT DISTINCT process_date FROM stock_prices
