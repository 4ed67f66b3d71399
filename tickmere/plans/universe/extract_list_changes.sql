SELECT url, cells[1] AS change_date, cells[2] AS added, cells[3] AS removed, cells[4] AS reason,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT page_id) AS n_pages
FROM page_rows WHERE table_no = 2
GROUP BY ALL
