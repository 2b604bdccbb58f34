WITH scored AS (
    SELECT block_height, mean_fee,
        (count(*) OVER baseline)::INT AS n_baseline,
        avg(mean_fee) OVER baseline AS baseline_fee,
        CASE WHEN n_baseline >= 5 AND min(mean_fee) OVER baseline < max(mean_fee) OVER baseline
            THEN (mean_fee - baseline_fee) / stddev_samp(mean_fee) OVER baseline
        END AS z_score
    FROM (
        SELECT block_height, sum(fee) / count(*) AS mean_fee
        FROM {{ledger_records}}
        WHERE fee IS NOT NULL
        GROUP BY 1
    )
    WINDOW baseline AS (ORDER BY block_height ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM scored
