-- uses: expected_counts_by_view
SELECT airport, bucket_start, tfm_arrivals, tbfm_arrivals, combined_arrivals
FROM expected_counts_by_view
WHERE seen = 'anchored' AND tfm_arrivals + tbfm_arrivals + combined_arrivals > 0
