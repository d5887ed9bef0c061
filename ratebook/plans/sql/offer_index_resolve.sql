-- Current-version addresses of the EC2, RDS and S3 offers under the default base URL.
SELECT o.key AS offer_code, 'https://pricing.example.invalid' || o.value.currentVersionUrl AS current_version_url
FROM offer_index i, unnest(map_entries(i.offers)) x(o) WHERE o.key IN ('AmazonEC2', 'AmazonRDS', 'AmazonS3')
