WITH trading AS (
    SELECT process_date, row_number() OVER (ORDER BY process_date) AS place FROM dated_rows
    GROUP BY process_date HAVING 10 * count(DISTINCT ticker) >= (SELECT count(DISTINCT ticker) FROM dated_rows)
), present AS (
    SELECT DISTINCT ticker, place FROM dated_rows JOIN trading USING (process_date)
), missed AS (
    SELECT ticker, process_date, place - row_number() OVER (PARTITION BY ticker ORDER BY place) AS gap
    FROM (SELECT ticker, min(place) AS first_place, max(place) AS last_place FROM present GROUP BY ticker)
    JOIN trading ON place BETWEEN first_place AND last_place
    ANTI JOIN present USING (ticker, place)
)
SELECT ticker, min(process_date) AS gap_start, max(process_date) AS gap_end, count(*) AS n_days,
       strftime(gap_start, '%m/%d/%Y') AS start_date, strftime(gap_end, '%m/%d/%Y') AS end_date
FROM missed
GROUP BY ticker, gap
