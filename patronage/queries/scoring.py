"""Queries for scoring customers with the saved CLV model and evaluating scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models.evaluation import errors
from patronage.operators import charts, moments, profiling, scores
from patronage.plans import modelling
from patronage.plans.incremental import update_scores
from patronage.queries.inputs import (
    TIERED_SCORES_CTE,
    TRAINABLE_CUSTOMERS_CTE,
    get_input_path,
    get_model_path,
    ensure_saved_model,
    table,
    load_tiered_scores,
    load_trainable_store_customers,
)
from patronage.session import get_unique_folder
from patronage.sources.schemas import (
    ANONYMOUS_INPUT,
    CUSTOMER_METRICS,
    CUSTOMER_SCORES,
    SCORE_UPDATES,
    SCORING_INPUT,
)
from patronage.vocabulary import FEATURES, MODEL_INPUTS


def train_save_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload and validate the CLV model, then write its predictions for new customers."""
    metrics_path = get_input_path(data_dir, CUSTOMER_METRICS)
    scoring_path = get_input_path(data_dir, SCORING_INPUT)
    model_path = get_model_path(spark, data_dir)
    output_dir = get_unique_folder(spark, "training")
    return modelling.train_and_predict(
        spark, metrics_path, scoring_path, model_path, output_dir
    ).table


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model and evaluate it on the training set, the test set and all trainable customers."""
    return modelling.validate_model(
        spark,
        ensure_saved_model(spark, data_dir),
        get_input_path(data_dir, CUSTOMER_METRICS),
    )


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers in the metrics table with the saved model and write the predictions."""
    model_path = ensure_saved_model(spark, data_dir)
    output_dir = get_unique_folder(spark, "scoring")
    return modelling.score_customers(
        spark, model_path, get_input_path(data_dir, CUSTOMER_METRICS), output_dir
    ).table


def score_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score an export that has no customer IDs, numbering its rows in file order."""
    model_path = ensure_saved_model(spark, data_dir)
    output_dir = get_unique_folder(spark, "scoring")
    return modelling.score_customers(
        spark, model_path, get_input_path(data_dir, ANONYMOUS_INPUT), output_dir
    ).table


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features each scoring input contains and how many of their values are null or non-finite."""
    identified_df, anonymous_df = (
        profiling.feature_availability(table(spark, data_dir, spec)).select(
            F.lit(spec.name).alias("source_table"), "*"
        )
        for spec in (SCORING_INPUT, ANONYMOUS_INPUT)
    )
    return identified_df.unionByName(anonymous_df)


AVAILABILITY_TEMPLATE = """
SELECT '{name}' AS source_table, feature, n_unusable IS NOT NULL AS is_present,
    (SELECT count(*) FROM {name}) AS n_rows, n_unusable
FROM wanted LEFT JOIN (
    SELECT feature, count(*) - count(*) FILTER (isfinite(x)) AS n_unusable
    FROM {name} UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*))) GROUP BY feature) USING (feature)
"""

SCORING_INPUT_CHECK_SQL = f"""
WITH wanted AS (SELECT unnest({list(FEATURES)}) AS feature)
{AVAILABILITY_TEMPLATE.format(name="new_customers")}
UNION ALL {AVAILABILITY_TEMPLATE.format(name="anonymous_customers")}
"""


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the training data and the scoring input."""
    return moments.measure_drift(
        load_trainable_store_customers(spark, data_dir),
        table(spark, data_dir, SCORING_INPUT),
        MODEL_INPUTS,
    )


SCORING_INPUT_DRIFT_SQL = f"""
WITH {TRAINABLE_CUSTOMERS_CTE},
trained AS (
    SELECT feature, avg(x) AS train_mean, stddev_pop(x) AS train_std, min(x) AS low, max(x) AS high
    FROM usable UNPIVOT (x FOR feature IN ({", ".join(MODEL_INPUTS)})) GROUP BY feature),
arrived AS (
    SELECT feature, x FROM new_customers UNPIVOT (x FOR feature IN ({", ".join(MODEL_INPUTS)})) WHERE isfinite(x)),
scaled AS (
    SELECT *, (x - train_mean) / if(train_std = 0, 1, train_std) AS z FROM trained LEFT JOIN arrived USING (feature))
SELECT feature, train_mean, train_std, count(x) AS n_new, avg(z) AS new_mean_z, stddev_pop(z) AS new_std_z,
    count(*) FILTER (x < low OR x > high) AS n_outside
FROM scaled GROUP BY ALL
"""


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles and range of the input scores."""
    return scores.summary(table(spark, data_dir, CUSTOMER_SCORES))


PREDICTION_SUMMARY_SQL = f"""
WITH {TIERED_SCORES_CTE}
SELECT count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_clv, stddev_samp(score) AS std_clv,
    min(score) AS min_clv, quantile_cont(score, 0.25) AS q25_clv, median(score) AS median_clv,
    quantile_cont(score, 0.75) AS q75_clv, max(score) AS max_clv
FROM scores
"""


def top_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by score, with their cumulative share of total predicted CLV."""
    return scores.get_top_customers(table(spark, data_dir, CUSTOMER_SCORES))


BEST_SCORES_CTE = """
best AS (
    SELECT customer_id, max(predicted_clv) AS predicted_clv
    FROM customer_scores WHERE customer_id IS NOT NULL AND isfinite(predicted_clv) GROUP BY customer_id)"""

TOP_VALUE_CUSTOMERS_SQL = f"""
WITH {BEST_SCORES_CTE}
SELECT (row_number() OVER ranked)::INT AS value_rank, customer_id, predicted_clv,
    100 * sum(predicted_clv) OVER ranked / nullif(sum(predicted_clv) OVER (), 0) AS cumulative_pct
FROM best WINDOW ranked AS (ORDER BY predicted_clv DESC, customer_id) QUALIFY value_rank <= 100
"""


def score_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of the input scores against the CLV target."""
    return errors(_load_scores_with_target(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_pairs"
    )


PAIRS_CTE = f"""{TRAINABLE_CUSTOMERS_CTE},
pairs AS (
    SELECT predicted_clv, clv FROM customer_scores JOIN usable USING (customer_id) WHERE isfinite(predicted_clv))"""

SCORE_ERROR_METRICS_SQL = f"""
WITH {PAIRS_CTE}
SELECT count(*) AS n_pairs, sqrt(avg((predicted_clv - clv) ** 2)) AS rmse, avg(abs(predicted_clv - clv)) AS mae,
    1 - rmse ** 2 / nullif(var_pop(clv), 0) AS r2
FROM pairs
"""


def score_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual CLV per score decile, as a compact alternative to a scatter plot."""
    return charts.decile_calibration(_load_scores_with_target(spark, data_dir))


SCORE_DECILE_CALIBRATION_SQL = f"""
WITH {PAIRS_CTE},
cuts AS (SELECT unnest(quantile_cont(predicted_clv, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS cut FROM pairs),
placed AS (SELECT *, (SELECT count(*) + 1 FROM cuts WHERE cut <= predicted_clv)::INT AS decile FROM pairs)
SELECT decile, count(*) AS n_pairs, avg(predicted_clv) AS mean_predicted, avg(clv) AS mean_actual,
    min(clv) AS min_actual, max(clv) AS max_actual, avg(abs(predicted_clv - clv)) AS mae
FROM placed GROUP BY decile
"""


def sample_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 predicted/actual CLV pairs per tier, for a scatter plot."""
    pairs_df = scores.join_scores_with_target(
        load_tiered_scores(spark, data_dir), table(spark, data_dir, CUSTOMER_METRICS)
    )
    return charts.sample_per_tier(pairs_df)


def upsert_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline scores, upsert the score updates, and return each customer's current score."""
    baseline_path = get_input_path(data_dir, CUSTOMER_SCORES)
    updates_path = get_input_path(data_dir, SCORE_UPDATES)
    return update_scores(
        spark, baseline_path, updates_path, get_unique_folder(spark, "score_store")
    ).table


STANDINGS_CTE = f"""{BEST_SCORES_CTE},
updates AS (
    SELECT customer_id, make_timestamp(epoch_us(scored_at)) AS scored_at, max(predicted_clv) AS predicted_clv
    FROM score_updates WHERE customer_id IS NOT NULL AND scored_at IS NOT NULL AND isfinite(predicted_clv)
    GROUP BY ALL),
latest AS (SELECT * FROM updates QUALIFY scored_at = max(scored_at) OVER (PARTITION BY customer_id)),
standings AS (
    SELECT customer_id, best.predicted_clv AS old_clv, coalesce(latest.predicted_clv, best.predicted_clv) AS new_clv,
        scored_at
    FROM best FULL JOIN latest USING (customer_id))"""

UPSERT_CUSTOMER_SCORES_SQL = f"""
WITH {STANDINGS_CTE}
SELECT customer_id, new_clv AS predicted_clv, scored_at,
    CASE WHEN old_clv IS NULL THEN 'inserted' WHEN scored_at IS NULL THEN 'unchanged' ELSE 'updated' END AS change_type
FROM standings
"""


def _load_scores_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.join_scores_with_target(
        table(spark, data_dir, CUSTOMER_SCORES),
        table(spark, data_dir, CUSTOMER_METRICS),
    )
