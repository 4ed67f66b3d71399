-- The terms that the jobs' SQL statements share, written plainly and for small data.
WITH dated_rows AS (
    SELECT * REPLACE (try_cast(process_date AS DATE) AS process_date)
    FROM stock_prices
    WHERE ticker IS NOT NULL AND regexp_full_match(process_date, '\d{4}-\d\d-\d\d')
      AND try_cast(process_date AS DATE) IS NOT NULL
), bars AS (
    SELECT ticker, process_date, try_cast(COLUMNS('^(open|high|low|close|adjclose|volume)$') AS DECIMAL(38, 8)),
           create_date, count(*) OVER (PARTITION BY ticker, process_date) AS n_rows
    FROM dated_rows AS raw
    QUALIFY row_number() OVER (
        PARTITION BY ticker, process_date
        ORDER BY create_date DESC, raw.adjclose DESC, raw.open DESC, raw.high DESC, raw.low DESC, raw.close DESC,
                 raw.volume DESC) = 1
), closes AS (
    SELECT ticker, process_date, adjclose, adjclose::DOUBLE AS price FROM bars WHERE adjclose > 0
), growths AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY process_date) AS growth FROM closes
), log_returns AS (
    SELECT ticker, process_date, ln(growth) AS r FROM growths WHERE abs(ln(growth)) <= 0.5
), month_ends AS (
    SELECT ticker, date_trunc('month', process_date)::DATE AS month_start, arg_max(price, process_date) AS price
    FROM closes GROUP BY ALL
), companies AS (
    SELECT symbol AS ticker, min(security) AS security, min(gics_sector) AS gics_sector,
           min(gics_sub_industry) AS gics_sub_industry
    FROM ticker_summary WHERE symbol IS NOT NULL GROUP BY symbol
), industry_returns AS MATERIALIZED (
    SELECT ticker, process_date, r, gics_sub_industry FROM log_returns JOIN companies USING (ticker)
), industry_pairs AS (
    SELECT a.ticker, b.ticker AS peer, gics_sub_industry, count(*) AS n_days, corr(a.r, b.r) AS correlation
    FROM industry_returns AS a JOIN industry_returns AS b USING (gics_sub_industry, process_date)
    WHERE a.ticker != b.ticker
    GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
), typed_stats AS (
    SELECT ticker, create_date, market_cap_intraday_5, enterprise_value_3,
           try_cast(COLUMNS('_over_|^peg_') AS DECIMAL(38, 8)),
           [try(CASE WHEN contains(size, 'B') THEN try_cast(replace(size, 'B', '') AS DECIMAL(38, 8)) * 1000000000
                     WHEN contains(size, 'T') THEN try_cast(replace(size, 'T', '') AS DECIMAL(38, 8)) * 1000000000000 END)
            FOR size IN [market_cap_intraday_5, enterprise_value_3]] AS sizes,
           sizes[1] AS market_cap, sizes[2] AS enterprise_value,
           count(*) OVER (PARTITION BY ticker) AS n_rows,
           row_number() OVER (
               PARTITION BY ticker
               ORDER BY create_date DESC, process_date DESC, market_cap_intraday_5 DESC, enterprise_value_3 DESC,
                        raw.trailing_p_over_e DESC, raw.forward_p_over_e_1 DESC, raw.peg_ratio_5_yr_expected_1 DESC,
                        raw.price_over_sales_ttm DESC, raw.price_over_book_mrq DESC,
                        raw.enterprise_value_over_revenue_3 DESC, raw.enterprise_value_over_ebitda_6 DESC) AS age
    FROM ticker_stats AS raw
), latest_stats AS (
    SELECT * FROM typed_stats LEFT JOIN companies USING (ticker) WHERE age = 1 AND ticker IS NOT NULL
), metric_columns AS (
    SELECT name, place, replace(name, '_', '') AS spelling
    FROM unnest([
        'market_cap_intraday_5', 'enterprise_value_3', 'trailing_p_over_e', 'forward_p_over_e_1',
        'peg_ratio_5_yr_expected_1', 'price_over_sales_ttm', 'price_over_book_mrq', 'enterprise_value_over_revenue_3',
        'enterprise_value_over_ebitda_6']) WITH ORDINALITY AS t(name, place)
), valuation_lines AS (
    SELECT response_id, run_id, ticker, line_no, line.cells AS cells,
           replace(regexp_replace(line.line_label, '[() ]', '_', 'g'), '/', '_over_') AS metric
    FROM valuation_responses, unnest(line_items) WITH ORDINALITY AS t(line, line_no)
    WHERE error_text IS NULL
), first_valuations AS (
    SELECT * FROM valuation_responses
    WHERE attempt <= 4 AND error_text IS NULL AND len(periods) > 0
      AND response_id NOT IN (SELECT response_id FROM valuation_lines WHERE metric IS NULL)
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY attempt, response_id) = 1
), first_prices AS (
    SELECT * FROM price_responses WHERE attempt <= 4 AND error_text IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY attempt, response_id) = 1
), runs AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS place,
           [CASE WHEN text IS NULL THEN started_at::DATE
                 WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END
            FOR text IN [start_date, end_date]] AS days
    FROM update_runs
), collected_bars AS (
    SELECT run_id, ticker, fetched_at, price_interval, unnest(bar)
    FROM first_prices AS answer JOIN runs USING (run_id), unnest(answer.bars) AS t(bar)
    WHERE bar.bar_date BETWEEN days[1] AND days[2]
), statement_cells AS (
    SELECT run_id, ticker, feed, periods[2] AS period, fetched_at, line_no, line.item_name AS item_name,
           if(isnan(line.amounts[2]), NULL, line.amounts[2]) AS amount
    FROM (
        SELECT * FROM statement_responses WHERE attempt <= 4 AND error_text IS NULL AND len(periods) >= 2
        QUALIFY row_number() OVER (PARTITION BY run_id, ticker, feed ORDER BY attempt, response_id) = 1
    ) LEFT JOIN unnest(line_items) WITH ORDINALITY AS t(line, line_no) ON true
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker, feed, line.item_name ORDER BY line_no) = 1
), reported_figures AS (
    SELECT ticker, feed, try_cast(periods[period_no] AS DATE) AS period, line.item_name AS item_name, amount,
           fetched_at, response_id
    FROM statement_responses, unnest(line_items) WITH ORDINALITY AS l(line, line_no),
         unnest(line.amounts) WITH ORDINALITY AS a(amount, period_no)
    WHERE error_text IS NULL AND isfinite(amount) AND item_name IS NOT NULL AND period IS NOT NULL
      AND regexp_full_match(periods[period_no], '\d{4}-\d\d-\d\d')
    QUALIFY row_number() OVER (PARTITION BY response_id, period, item_name ORDER BY line_no, period_no) = 1
), figures AS (
    SELECT ticker, feed, period, item_name, amount FROM reported_figures
    QUALIFY row_number() OVER (PARTITION BY ticker, feed, period, item_name ORDER BY fetched_at DESC, response_id DESC) = 1
), period_figures AS (
    SELECT ticker, period, count(DISTINCT feed)::INT AS n_feeds, map(list(feed || '.' || item_name), list(amount)) AS f
    FROM figures GROUP BY ticker, period
), first_files AS (
    SELECT * FROM landed_files QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id) = 1
), delivered_lines AS (
    -- In the universe's files, commas within an enclosed field do not split.
    SELECT delivery_id, file_path, line_no::INT AS line_no, line_text, split_part(file_path, '/', 1) AS folder,
           if(folder = 'tickers_summary',
              regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1),
              string_split(line_text, ',')) AS fields,
           folder = 'tickers_summary' AND regexp_full_match(fields[-1], '"([^"]|"")*') AS unclosed,
           [nullif(if(folder = 'tickers_summary' AND regexp_full_match(field, '"([^"]|"")*"'),
                      replace(field[2:-2], '""', '"'), field), '') FOR field IN fields] AS v
    FROM landed_files, unnest(regexp_split_to_array(file_text, '\r?\n')) WITH ORDINALITY AS t(line_text, line_no)
    WHERE line_no > 1 AND line_text != '' AND contains(file_path, '/')
), file_lines AS (
    SELECT * EXCLUDE (delivery_id) FROM delivered_lines SEMI JOIN first_files USING (delivery_id)
), page_rows AS (
    -- Knows numeric entities and the few named ones below; tests/test_pages.py covers the rest of HTML.
    SELECT page_id, run_id, url, fetched_at, table_no,
           row_number() OVER (PARTITION BY page_id, table_no ORDER BY tr_no) - 1 AS row_no,
           [nullif(trim(regexp_replace(array_to_string([
                CASE WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
                     WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INT)
                     ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': ' ',
                                        '&eacute;': 'é'}[piece], piece) END
                FOR piece IN regexp_extract_all(
                    regexp_replace(regexp_replace(cell, '(?is)<(/td|/?th)\b.*', ''), '<[^>]*>', '', 'g'),
                    '&#?\w+;|[^&]+|&')], ''), '[\s\x{a0}]+', ' ', 'g')), '')
            FOR cell IN regexp_split_to_array(tr, '(?i)<td\b[^>]*>')[2:]] AS cells
    FROM constituent_pages,
         unnest(regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?(?:</table>|$)'))
             WITH ORDINALITY AS t(markup, table_no),
         unnest(regexp_split_to_array(markup, '(?i)</?tr\b[^>]*>')) WITH ORDINALITY AS r(tr, tr_no)
    WHERE regexp_matches(tr, '(?i)<td\b')
), member_rows AS (
    SELECT *, cells[1] AS symbol FROM page_rows WHERE table_no = 1
)
