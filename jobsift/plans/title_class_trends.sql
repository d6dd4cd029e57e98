-- Daily new relevant postings per title class with their span-7 EWMA.
--@include _valid
--@include _population
, series AS (SELECT unnest(['AI', 'ANA', 'DE', 'DS', 'ML', 'PRG', 'STAT']) AS series)
--@include _ewma_class
