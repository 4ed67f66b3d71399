SELECT file_path, line_no, n_expected, len(v)::INT AS n_found,
       CASE WHEN n_found < n_expected THEN 'too_short' WHEN n_found > n_expected THEN 'too_long'
            ELSE 'unclosed_quote' END AS reason,
       line_text
FROM file_lines JOIN (VALUES ('stat', 12), ('stock_prices', 9), ('tickers_summary', 10)) AS t(folder, n_expected) USING (folder)
WHERE len(v) != n_expected OR unclosed
