-- Gains over quantile deciles with signed spread and unrounded KS.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), qr AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset ORDER BY score ASC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset) AS n FROM s),
qd AS (SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE 11 - greatest(1, (10 * (rnk - 1) + (n - 1) - 1) // (n - 1)) END AS INTEGER) AS decile FROM qr), qa AS (SELECT model_type, dataset, decile, CAST(count(*) AS BIGINT) AS total, CAST(sum(target) AS BIGINT) AS target FROM qd GROUP BY model_type, dataset, decile),
qg AS (SELECT model_type, dataset, decile, total, target, total - target AS nontarget, 100.0::DOUBLE * target / total AS pct_tar, CAST(sum(target) OVER c AS BIGINT) AS cum_tar, CAST(sum(total - target) OVER c AS BIGINT) AS cum_nontar, sum(target) OVER p AS tot_p, sum(total - target) OVER p AS tot_n FROM qa WINDOW c AS (PARTITION BY model_type, dataset ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p AS (PARTITION BY model_type, dataset)),
qs AS (SELECT model_type, dataset, decile, total, target, nontarget, pct_tar, cum_tar, cum_nontar, CASE WHEN tot_p <> 0 THEN 100.0::DOUBLE * cum_tar / tot_p END AS dist_tar, CASE WHEN tot_n <> 0 THEN 100.0::DOUBLE * cum_nontar / tot_n END AS dist_nontar FROM qg)
SELECT *, dist_tar - dist_nontar AS spread, max(dist_tar - dist_nontar) OVER (PARTITION BY model_type, dataset) AS ks FROM qs
