-- Request URL of each active search.
SELECT search_id,
       'https://jobs.example.test/jobs?as_and=' || replace(role, '_', '+')
       || '&as_phr=&as_any=&as_not=&as_ttl=&as_cmp=&jt=all&st=&salary=&radius=' || CAST(radius_miles AS VARCHAR)
       || '&filter=0&l=' || replace(replace(location, '_', '+'), ',', '%2C')
       || '&fromage=' || CAST(max_age_days AS VARCHAR) || '&limit=' || CAST(result_limit AS VARCHAR)
       || '&sort=date&psf=advsrch' AS url
FROM searches WHERE active
