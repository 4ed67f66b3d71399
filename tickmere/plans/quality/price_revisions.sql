SELECT ticker, process_date, count(*) AS n_rows, count(DISTINCT number) AS n_values,
       first(number ORDER BY create_date NULLS FIRST, number) AS first_adjclose,
       last(number ORDER BY create_date NULLS FIRST, number) AS last_adjclose,
       first(create_date ORDER BY create_date NULLS FIRST) AS first_seen, max(create_date) AS last_seen,
       last_adjclose::DOUBLE / nullif(first_adjclose, 0)::DOUBLE AS revision
FROM (SELECT *, try_cast(adjclose AS DECIMAL(38, 8)) AS number FROM dated_rows) WHERE number IS NOT NULL
GROUP BY ticker, process_date HAVING n_values > 1
