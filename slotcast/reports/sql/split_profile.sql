-- uses: forecast_counts
SELECT airport, split, source, count(*) AS n_buckets, avg(arrivals) AS mean_arrivals,
       stddev_samp(arrivals) AS std_arrivals
FROM (SELECT airport, split, unnest(['tfm', 'tbfm', 'combined']) AS source,
             unnest([tfm_arrivals, tbfm_arrivals, combined_arrivals]) AS arrivals
      FROM forecast_counts)
GROUP BY ALL
