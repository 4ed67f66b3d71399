WITH still_in_lake AS (
    SELECT later.run_id AS after_run, earlier.run_id
    FROM runs AS later JOIN runs AS earlier ON earlier.place <= later.place
    WHERE NOT EXISTS (FROM runs WHERE start_over AND place > earlier.place AND place <= later.place)
)
SELECT run_id,
       (SELECT count(*) FROM first_valuations JOIN still_in_lake USING (run_id) WHERE after_run = run.run_id) AS stats_rows,
       (SELECT count(*) FROM collected_bars JOIN still_in_lake USING (run_id) WHERE after_run = run.run_id) AS price_rows,
       (SELECT count(*) FROM member_rows WHERE run_id = run.run_id) AS summary_rows,
       (SELECT count(DISTINCT bar_date) FROM collected_bars JOIN still_in_lake USING (run_id)
        WHERE after_run = run.run_id) AS n_dates
FROM runs AS run
