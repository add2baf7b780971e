-- uses: listing_stages
SELECT run_date, stage, count(*) AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS lot_share
FROM listing_stages
GROUP BY run_date, stage
