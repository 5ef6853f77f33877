"""DuckDB reference queries for the plans in `stationcast.plans.modelling` that do not fit tree models."""

from stationcast.plans.inputs_sql import (
    CORE_FEATURES,
    FOLDED,
    LABELLED,
    LINEAR_BASELINE,
    TRAIN_END,
    VALIDATION_END,
    accuracy_metrics_sql,
    least_squares_sql,
    linear_prediction_sql,
)

PERSISTENCE_BASELINE = f"""
WITH {LABELLED}
SELECT CASE WHEN hour_timestamp < {TRAIN_END} THEN 'train'
        WHEN hour_timestamp < {VALIDATION_END} THEN 'validation' ELSE 'test' END AS split_name,
    count(*) AS row_count, {accuracy_metrics_sql("free_bikes_current")}
FROM block GROUP BY split_name"""

LINEAR_FORECAST = f"""
WITH {LINEAR_BASELINE}
SELECT station_id, hour_timestamp, free_bikes_current, free_bikes_next_hour,
    {linear_prediction_sql(CORE_FEATURES)} AS prediction
FROM (SELECT *, 0 AS fit FROM block) JOIN weights USING (fit)
WHERE hour_timestamp >= {TRAIN_END} AND hour_timestamp < {VALIDATION_END}"""

CROSS_VALIDATE_BASELINES = f"""
WITH {FOLDED},
{least_squares_sql("SELECT *, unnest(range(validation_fold + 1, 4)) AS fit FROM folded", CORE_FEATURES)},
scored AS (
    SELECT unnest(['persistence', 'linear']) AS model_name,
        unnest([free_bikes_current, {linear_prediction_sql(CORE_FEATURES)}]) AS prediction,
        validation_fold AS fold, train_rows, free_bikes_next_hour
    FROM folded JOIN weights ON fit = validation_fold
),
scores AS (
    SELECT model_name, fold, train_rows, count(*) AS validation_rows, {accuracy_metrics_sql("prediction")}
    FROM scored GROUP BY model_name, fold, train_rows
)
SELECT *, avg(rmse) OVER (PARTITION BY model_name) AS cv_rmse_mean FROM scores"""

RUN_RESULTS = f"""
WITH {FOLDED},
sizes AS (
    SELECT count(*) FILTER (hour_timestamp < {TRAIN_END}) AS train_rows,
        count(*) FILTER (hour_timestamp >= {TRAIN_END}) AS val_rows, count(*) AS dev_rows
    FROM folded
),
folds AS (
    FROM (SELECT validation_fold, {accuracy_metrics_sql("free_bikes_current")} FROM folded GROUP BY 1)
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (rmse, mae, r2)) WHERE validation_fold > 0
),
test AS (
    SELECT count(*)::DOUBLE AS "rows", {accuracy_metrics_sql("free_bikes_current")}
    FROM training WHERE hour_timestamp >= {VALIDATION_END}
)
SELECT unnest(['cv', 'final_test']) AS run_name, metric AS metric_name, amount::DOUBLE AS metric_value
FROM sizes UNPIVOT (amount FOR metric IN (train_rows, val_rows, dev_rows))
UNION ALL SELECT 'cv', 'fold_' || validation_fold || '_' || metric, amount FROM folds
UNION ALL SELECT 'cv', 'cv_' || metric || '_mean', if(count(amount) = 3, avg(amount), NULL) FROM folds GROUP BY metric
UNION ALL SELECT 'final_test', 'test_' || metric, amount
FROM test UNPIVOT INCLUDE NULLS (amount FOR metric IN ("rows", rmse, mae, r2))"""
