SELECT md5(distribution_center_id::VARCHAR) AS distribution_center_sk, *
FROM brz_distribution_centers
