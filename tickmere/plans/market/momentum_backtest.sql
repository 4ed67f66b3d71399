WITH entries AS (
    SELECT this.month_start, this.ticker, before.price / older.price AS signal, this.price / before.price AS outcome
    FROM month_ends AS this
    JOIN month_ends AS before ON before.ticker = this.ticker AND before.month_start = this.month_start - INTERVAL 1 MONTH
    JOIN month_ends AS older ON older.ticker = this.ticker AND older.month_start = this.month_start - INTERVAL 4 MONTH
), grouped AS (
    SELECT *, 5 * (row_number() OVER (months ORDER BY signal, ticker) - 1) // count(*) OVER months + 1 AS fifth
    FROM entries WINDOW months AS (PARTITION BY month_start)
)
SELECT month_start, fifth::INT AS quintile, count(*) AS n_tickers, median(signal) AS median_signal,
       median(outcome) AS median_outcome, count(*) FILTER (outcome > 1) AS n_gainers
FROM grouped
GROUP BY ALL
