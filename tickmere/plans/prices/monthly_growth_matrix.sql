SELECT this.ticker, year(this.month_start)::INT AS year,
       max(this.price / before.price) FILTER (month(this.month_start) = 1) AS m01,
       max(this.price / before.price) FILTER (month(this.month_start) = 2) AS m02,
       max(this.price / before.price) FILTER (month(this.month_start) = 3) AS m03,
       max(this.price / before.price) FILTER (month(this.month_start) = 4) AS m04,
       max(this.price / before.price) FILTER (month(this.month_start) = 5) AS m05,
       max(this.price / before.price) FILTER (month(this.month_start) = 6) AS m06,
       max(this.price / before.price) FILTER (month(this.month_start) = 7) AS m07,
       max(this.price / before.price) FILTER (month(this.month_start) = 8) AS m08,
       max(this.price / before.price) FILTER (month(this.month_start) = 9) AS m09,
       max(this.price / before.price) FILTER (month(this.month_start) = 10) AS m10,
       max(this.price / before.price) FILTER (month(this.month_start) = 11) AS m11,
       max(this.price / before.price) FILTER (month(this.month_start) = 12) AS m12,
       arg_max(this.price, this.month_start) / max(last_year.price) AS year_growth
FROM month_ends AS this
LEFT JOIN month_ends AS before ON before.ticker = this.ticker AND before.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN (SELECT ticker, year(month_start) AS y, arg_max(price, month_start) AS price FROM month_ends GROUP BY ALL) AS last_year
       ON last_year.ticker = this.ticker AND last_year.y = year(this.month_start) - 1
GROUP BY 1, 2
