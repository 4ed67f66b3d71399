SELECT page_id, run_id, row_no::VARCHAR AS process_date, symbol, cells[2] AS security, cells[3] AS sec_filings,
       cells[4] AS gics_sector, cells[5] AS gics_sub_industry, cells[6] AS headquarters_location,
       cells[7] AS date_first_added, cells[8] AS cik, cells[9] AS founded
FROM member_rows
