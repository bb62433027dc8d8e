SELECT DISTINCT role, location,
       'https://jobs.example.com/jobs?as_and=' || replace(role, '_', '+')
       || '&as_phr=&as_any=&as_not=&as_ttl=&as_cmp=&jt=all&st=&salary=&radius=25&filter=0&l='
       || replace(replace(location, '_', '+'), ',', '%2C')
       || '&fromage=1&limit=1000&sort=date&psf=advsrch' AS url
FROM searches
