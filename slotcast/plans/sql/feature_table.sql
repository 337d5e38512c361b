-- uses: features_by_view
SELECT * EXCLUDE (seen) FROM features_by_view WHERE seen = 'latest'
