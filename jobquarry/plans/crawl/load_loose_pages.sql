SELECT archive_key, CASE WHEN kind = 'search' THEN 'search' ELSE 'detail' END AS kind,
       role_folder AS role, location_folder AS location, link_folder,
       date_trunc('second', fetched_at) AS fetched_at, html
FROM ${filed_pages}
WHERE html <> ''
QUALIFY page_id = max(page_id) OVER (PARTITION BY archive_key)
