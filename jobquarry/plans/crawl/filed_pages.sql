-- Pages with their archive key and the folder names in it.
SELECT *,
       lower(regexp_replace(role, '[_+]', '', 'g')) AS role_folder,
       lower(regexp_replace(location, '[_+,]', '', 'g')) AS location_folder,
       CASE WHEN kind <> 'search'
            THEN replace(regexp_replace(url, '^https://jobs\.example\.com', '')[:250], '/', '-') END AS link_folder,
       strftime(fetched_at, 'html/%Y/%m/%d/%H/') || role_folder || '/' || location_folder || '/'
       || coalesce(link_folder || '/job-posting', 'search-posting')
       || strftime(fetched_at, '%Y-%m-%d-%H-%M-%S.html') AS archive_key
FROM crawl_pages
