WITH RECURSIVE steps AS (
    SELECT url, target FROM link_redirects
    WHERE target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, target DESC) = 1
),
postings AS (SELECT *, 'https://jobs.example.com' || link AS start FROM ${dedup_postings}),
walks(start, url, visited) AS (
    SELECT DISTINCT start, start, [start] FROM postings WHERE start IS NOT NULL
    UNION ALL
    SELECT start, target, list_append(visited, target)
    FROM walks JOIN steps USING (url)
    WHERE NOT list_contains(visited, target)
),
ends AS (SELECT start, url, len(visited)::INT - 1 AS hops FROM walks ANTI JOIN steps USING (url))
SELECT title, company, city, state,
       CASE WHEN link IS NULL THEN 'no_link' WHEN hops IS NULL THEN 'loop'
            WHEN hops = 0 THEN 'direct' ELSE 'resolved' END AS status,
       url AS final_url, hops
FROM postings LEFT JOIN ends USING (start)
