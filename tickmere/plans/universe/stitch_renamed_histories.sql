WITH RECURSIVE renamings AS MATERIALIZED (
    SELECT cells[3] AS old, try_cast(cells[1] AS DATE) AS day, min(cells[2]) AS new
    FROM page_rows
    WHERE table_no = 2 AND cells[4] = 'New symbol' AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
      AND day IS NOT NULL AND old IS NOT NULL AND cells[2] IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lag(day) OVER (PARTITION BY old ORDER BY day) AS day_before FROM renamings
), quotes AS (
    SELECT ticker, process_date, false AS answered, NULL::TIMESTAMP AS fetched_at, create_date,
           try_cast(adjclose AS DECIMAL(38, 8)) AS adjclose
    FROM dated_rows
    UNION ALL
    SELECT ticker, bar.bar_date, true, fetched_at, NULL, try_cast(bar.adjclose::VARCHAR AS DECIMAL(38, 8))
    FROM price_responses AS answer JOIN update_runs USING (run_id), unnest(answer.bars) AS t(bar)
    WHERE error_text IS NULL AND price_interval = '1d' AND bar.bar_date IS NOT NULL
), followed AS (
    SELECT *, ticker AS symbol, process_date AS since FROM quotes WHERE adjclose > 0
    UNION ALL
    SELECT followed.* REPLACE (new AS symbol, day AS since)
    FROM followed JOIN spans ON old = symbol AND day > since AND (day_before > since) IS NOT true
), stitched AS (
    SELECT symbol, process_date, ticker AS quoted_as, adjclose
    FROM followed ANTI JOIN renamings ON old = symbol AND day > since
    QUALIFY row_number() OVER (
        PARTITION BY symbol, process_date
        ORDER BY answered DESC, fetched_at DESC, create_date DESC, adjclose DESC, ticker DESC) = 1
)
SELECT *, adjclose::DOUBLE / lag(adjclose::DOUBLE) OVER (PARTITION BY symbol ORDER BY process_date) AS adjclose_growth
FROM stitched
