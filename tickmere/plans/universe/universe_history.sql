WITH paged_runs AS (
    SELECT run_id, started_at, row_number() OVER (ORDER BY place) AS step, lead(started_at) OVER (ORDER BY place) AS ends
    FROM runs WHERE run_id IN (SELECT run_id FROM constituent_pages)
), listed AS (
    SELECT symbol, cells[2] AS security, cells[4] AS gics_sector, paged_runs.*
    FROM member_rows JOIN paged_runs USING (run_id) WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, run_id ORDER BY cells[2], cells[4]) = 1
), marked AS (
    SELECT *, (step - 1, security, gics_sector) IS DISTINCT FROM
              lag((step, security, gics_sector)) OVER (PARTITION BY symbol ORDER BY step) AS opens
    FROM listed
)
SELECT symbol, first(run_id ORDER BY step) AS first_run_id, security, gics_sector, min(started_at) AS valid_from,
       last(ends ORDER BY step) AS valid_to, count(*)::INT AS n_runs
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY step) AS stretch FROM marked)
GROUP BY symbol, security, gics_sector, stretch
