-- Daily new relevant postings per region with their span-7 EWMA.
--@include _valid
--@include _population
, series AS (SELECT unnest(['CA', 'NY', 'OR', 'WA']) AS series)
--@include _ewma_region
