SELECT file_path, line_no, v[1] AS process_date, v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close,
       v[6] AS adjclose, v[7] AS volume, v[8] AS ticker, v[9] AS create_date
FROM file_lines WHERE folder = 'stock_prices' AND len(v) = 9
