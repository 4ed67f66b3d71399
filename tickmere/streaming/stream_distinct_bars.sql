SELECT DISTINCT * EXCLUDE (create_date) FROM stock_prices
