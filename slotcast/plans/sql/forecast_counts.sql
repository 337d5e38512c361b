-- uses: expected_counts_by_view
SELECT * EXCLUDE (seen) FROM expected_counts_by_view WHERE seen = 'latest'
