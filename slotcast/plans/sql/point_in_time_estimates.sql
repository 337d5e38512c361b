-- uses: hourly_estimates
SELECT * FROM hourly_estimates WHERE hour(anchor) % 4 = 1
