-- Archive key of every stored page.
WITH p AS (
    SELECT r.page_id, r.kind, r.url, timezone('UTC', r.fetched_at) AS t,
           lower(replace(s.role, '_', '')) AS role_slug,
           lower(replace(replace(s.location, '_', ''), ',', '')) AS loc_slug
    FROM raw_pages r LEFT JOIN searches s USING (search_id)
)
SELECT page_id, kind,
       'html/' || strftime(t, '%Y/%m/%d/%H') || '/' || role_slug || '/' || loc_slug || '/'
       || CASE WHEN kind = 'listing' THEN 'listing-'
               ELSE replace(left(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', ''), 250), '/', '-') || '/posting-' END
       || strftime(t, '%Y-%m-%d-%H-%M-%S') || '.html' AS archive_key
FROM p
