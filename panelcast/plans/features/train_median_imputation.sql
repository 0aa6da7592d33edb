-- Design rows whose missing features have the training median.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), marked AS (
    SELECT *,
        if(row_number() OVER (per_feature ORDER BY ts) <= count(*) OVER per_feature * 4 // 5, 'train', 'test') AS split
    FROM cells
    WINDOW per_feature AS (PARTITION BY series_id, feature)
), filled AS (
    SELECT series_id, ts, split, price, feature,
        coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY series_id, feature), 0) AS x
    FROM marked
)
PIVOT filled ON feature IN (
    'feature_0', 'feature_1', 'feature_2', 'feature_3', 'feature_4', 'feature_5', 'feature_6',
    'feature_7', 'feature_8', 'feature_9', 'feature_10', 'feature_11', 'feature_12', 'feature_13',
    'feature_14', 'feature_15', 'feature_16', 'feature_17', 'feature_18', 'feature_19'
)
USING max(x)
GROUP BY series_id, ts, split, price
