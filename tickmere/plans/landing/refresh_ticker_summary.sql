SELECT file_path, line_no, v[1] AS process_date, v[2] AS symbol, v[3] AS security, v[4] AS sec_filings,
       v[5] AS gics_sector, v[6] AS gics_sub_industry, v[7] AS headquarters_location, v[8] AS date_first_added,
       v[9] AS cik, v[10] AS founded
FROM file_lines
WHERE folder = 'tickers_summary' AND len(v) = 10 AND NOT unclosed AND split_part(file_path, '/', -1) = (
    SELECT max(split_part(file_path, '/', -1)) FROM landed_files WHERE starts_with(file_path, 'tickers_summary/'))
