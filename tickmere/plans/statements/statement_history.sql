WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY ticker, feed ORDER BY period DESC)::INT AS period_rank FROM figures
)
SELECT this.*, older.amount AS previous_amount, if(older.amount > 0, this.amount / older.amount, NULL) AS growth
FROM ranked AS this
LEFT JOIN ranked AS older ON older.ticker = this.ticker AND older.feed = this.feed AND older.item_name = this.item_name
                         AND older.period_rank = this.period_rank + 1
