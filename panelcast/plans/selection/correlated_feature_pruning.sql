-- Which features each series drops for low variance or for a more useful near-copy.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT series_id, ts, price, feature, feature[9:]::INTEGER AS number,
        coalesce(x, median(x) OVER (PARTITION BY series_id, feature), 0) AS x
    FROM cells
), features AS (
    SELECT series_id, feature, number, round(var_pop(x), 9) > 0.01 AS varies,
        if(varies AND min(price) < max(price), round(abs(corr(x, price)), 9), 0) AS usefulness
    FROM filled
    GROUP BY series_id, feature, number
    HAVING count(*) >= 10
), varied AS (
    SELECT * FROM filled JOIN features USING (series_id, feature, number) WHERE varies
), members AS (
    SELECT series_id, head.number AS head_number, other.number, other.usefulness
    FROM varied AS head JOIN varied AS other USING (series_id, ts)
    WHERE other.number <= head.number
    GROUP BY series_id, head.number, other.number, other.usefulness
    HAVING round(abs(corr(head.x, other.x)), 9) > 0.95
), beaten AS (
    SELECT DISTINCT series_id, number, true AS is_beaten
    FROM members
    QUALIFY number < head_number
        AND row_number() OVER (PARTITION BY series_id, head_number ORDER BY usefulness DESC, number) > 1
)
SELECT series_id, feature,
    CASE WHEN NOT varies THEN 'low_variance' WHEN is_beaten THEN 'correlated' ELSE 'kept' END AS status
FROM features LEFT JOIN beaten USING (series_id, number)
