-- Mutual information over deciles and correlation with the price, and the ranks by both.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT series_id, ts, price, feature, feature[9:]::INTEGER AS number,
        coalesce(x, median(x) OVER (PARTITION BY series_id, feature), 0) AS x
    FROM cells
), binned AS (
    SELECT *, count(*) OVER per_feature AS n,
        10 * (rank() OVER (per_feature ORDER BY x) - 1) // n AS x_bin,
        10 * (rank() OVER (per_feature ORDER BY price) - 1) // n AS price_bin
    FROM filled
    WINDOW per_feature AS (PARTITION BY series_id, feature)
    QUALIFY n >= 10
), shares AS (
    SELECT series_id, feature, count(*) / max(n) AS joint,
        sum(joint) OVER (PARTITION BY series_id, feature, x_bin) AS of_x,
        sum(joint) OVER (PARTITION BY series_id, feature, price_bin) AS of_price
    FROM binned
    GROUP BY series_id, feature, x_bin, price_bin
), information AS (
    SELECT series_id, feature, greatest(sum(joint * ln(joint / (of_x * of_price))), 0) AS mutual_information
    FROM shares
    GROUP BY ALL
), correlations AS (
    SELECT series_id, feature, number,
        if(min(x) < max(x) AND min(price) < max(price), abs(corr(x, price)), NULL) AS abs_correlation
    FROM binned
    GROUP BY ALL
)
SELECT series_id, feature, mutual_information, abs_correlation,
    row_number() OVER (series ORDER BY round(mutual_information, 9) DESC, number)::INTEGER AS mi_rank,
    row_number() OVER (series ORDER BY round(abs_correlation, 9) DESC NULLS LAST, number)::INTEGER AS correlation_rank
FROM information JOIN correlations USING (series_id, feature)
WINDOW series AS (PARTITION BY series_id)
