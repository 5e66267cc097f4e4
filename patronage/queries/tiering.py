"""Queries that assign customers to value tiers and segments, and report on them."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.numeric import double, finite_or_null
from patronage.models import segments
from patronage.operators import charts, features, history, scores, tier_reports, tiers
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.target import with_target
from patronage.plans.segmentation import (
    choose_segment_count,
    export_tier_report,
    segment_customers,
)
from patronage.queries.inputs import (
    VALID_LINES_CTE,
    CUSTOMER_ROLLUP_TEMPLATE,
    THRESHOLDS_TEMPLATE,
    TIER_TEMPLATE,
    TIERED_SCORES_CTE,
    WEB_CUSTOMERS_CTE,
    kept_lines,
    get_input_path,
    table,
    load_tiered_scores,
    load_trainable_store_customers,
    load_web_customers,
)
from patronage.queries.scoring import STANDINGS_CTE
from patronage.session import get_unique_folder, create_literal_df
from patronage.settings import DEFAULTS
from patronage.sources.schemas import (
    CUSTOMER_METRICS,
    CUSTOMER_SCORES,
    RUN_CONFIGS,
    SCORE_UPDATES,
    TIER_PLAYBOOK,
)


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower score thresholds of the high and medium tiers."""
    scores_df = table(spark, data_dir, CUSTOMER_SCORES)
    n_scored, thresholds = exact_quantiles(
        scores_df, finite_or_null("predicted_clv"), tiers.get_tier_quantiles(DEFAULTS)
    )
    return create_literal_df(
        spark,
        [(n_scored, *thresholds)],
        "n_scored bigint, high_threshold double, low_threshold double",
    )


TIER_THRESHOLDS_SQL = f"""
WITH {TIERED_SCORES_CTE}
SELECT (SELECT count(score) FROM scores) AS n_scored, high AS high_threshold, low AS low_threshold FROM thresholds
"""


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored customer a tier: high starts at the 0.8 score quantile and medium at the 0.3 quantile."""
    return load_tiered_scores(spark, data_dir)


VALUE_TIERS_SQL = f"WITH {TIERED_SCORES_CTE} SELECT customer_id, score AS predicted_clv, clv_segment FROM tiered"


def approx_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers using single-pass approximate quantiles with a rank error of at most 0.1%."""
    scores_df = table(spark, data_dir, CUSTOMER_SCORES)
    thresholds = tiers.compute_approx_thresholds(scores_df)
    with_thresholds_df = scores_df.withColumns(
        {
            "high_threshold": double(thresholds.high),
            "low_threshold": double(thresholds.low),
        }
    )
    return tiers.with_tiers(with_thresholds_df, thresholds=thresholds)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, customer share and mean score of all three tiers, for bar and pie charts."""
    return tier_reports.distribution(load_tiered_scores(spark, data_dir))


TIER_DISTRIBUTION_SQL = f"""
WITH {TIERED_SCORES_CTE}
SELECT tier_names.clv_segment, count(tiered.clv_segment) AS n_customers,
    100 * n_customers / (SELECT greatest(count(*), 1) FROM tiered) AS pct_customers, avg(score) AS mean_clv
FROM tier_names LEFT JOIN tiered ON tier_names.clv_segment = tiered.clv_segment GROUP BY 1
"""


def tier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's size, score statistics and share of total predicted CLV."""
    return tier_reports.profiles(
        tier_reports.score_figures(load_tiered_scores(spark, data_dir))
    )


TIER_PROFILES_SQL = f"""
WITH {TIERED_SCORES_CTE}
SELECT clv_segment, count(*) AS n_customers, 100 * count(*) / (SELECT count(*) FROM tiered) AS pct_customers,
    avg(score) AS mean_clv, median(score) AS median_clv, min(score) AS min_clv, max(score) AS max_clv,
    coalesce(sum(score), 0) AS total_clv,
    100 * total_clv / (SELECT nullif(sum(score), 0) FROM tiered) AS contribution_pct
FROM tiered GROUP BY clv_segment
"""


def tier_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the playbook's marketing actions to the size and mean score of each non-empty tier."""
    distribution_df = tier_reports.distribution(load_tiered_scores(spark, data_dir))
    return tier_reports.strategies(
        distribution_df, table(spark, data_dir, TIER_PLAYBOOK)
    )


TIER_STRATEGIES_SQL = f"""
WITH {TIERED_SCORES_CTE},
sizes AS (SELECT clv_segment, count(*) AS n_customers, avg(score) AS mean_clv FROM tiered GROUP BY clv_segment)
SELECT action_id, clv_segment, action_text, n_customers, mean_clv FROM tier_playbook JOIN sizes ON tier = clv_segment
"""


def tiers_by_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's size and total CLV for every run configuration with a valid percentile pair."""
    return tier_reports.by_configuration(
        table(spark, data_dir, CUSTOMER_SCORES), table(spark, data_dir, RUN_CONFIGS)
    )


TIERS_BY_CONFIGURATION_SQL = f"""
WITH {TIERED_SCORES_CTE},
wanted AS (
    SELECT config_id, coalesce(high_percentile, 0.8) AS hp, coalesce(low_percentile, 0.3) AS lp
    FROM run_configs WHERE 0 <= lp AND lp <= hp AND hp <= 1),
ordered AS (
    SELECT score, coalesce(lead(score) OVER rising, score) AS next_score, row_number() OVER rising - 1 AS place,
        count(*) OVER () - 1 AS last_place
    FROM scores WHERE score IS NOT NULL WINDOW rising AS (ORDER BY score)),
cuts AS (
    SELECT p, score + (next_score - score) * (p::DECIMAL(18, 12) * last_place - place) AS cut
    FROM (SELECT DISTINCT unnest([hp, lp]) AS p FROM wanted)
    JOIN ordered ON place = floor(p::DECIMAL(18, 12) * last_place)),
bounds AS (
    SELECT config_id, (SELECT cut FROM cuts WHERE p = hp) AS high, (SELECT cut FROM cuts WHERE p = lp) AS low
    FROM wanted)
SELECT config_id, clv_segment,
    CASE clv_segment WHEN 'High Value' THEN high WHEN 'Medium Value' THEN low END AS lower_bound,
    count(present) AS n_customers, coalesce(sum(score), 0) AS total_clv
FROM (SELECT * FROM bounds, tier_names)
LEFT JOIN (SELECT score, 1 AS present FROM scores) ON clv_segment = {TIER_TEMPLATE.format(score="score")}
GROUP BY ALL
"""


def tier_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each tier: quartiles, whiskers and outlier count."""
    return charts.boxplot(load_tiered_scores(spark, data_dir))


TIER_BOXPLOT_SQL = f"""
WITH {TIERED_SCORES_CTE},
boxes AS (
    SELECT clv_segment, count(score) AS n_scored, quantile_cont(score, 0.25) AS q1, median(score) AS median_clv,
        quantile_cont(score, 0.75) AS q3
    FROM tiered WHERE score IS NOT NULL GROUP BY clv_segment),
fenced AS (
    SELECT *, score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN tiered USING (clv_segment))
SELECT clv_segment, n_scored, q1, median_clv, q3, min(score) FILTER (inside) AS whisker_low,
    max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""


def tier_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin score histogram per tier, using the same bin edges for all tiers."""
    return charts.histogram(load_tiered_scores(spark, data_dir), shared_range=True)


HISTOGRAM_TEMPLATE = """
ranges AS (SELECT clv_segment, {low} AS low, {high} AS high FROM tiered WHERE score IS NOT NULL GROUP BY clv_segment),
bins AS (
    SELECT clv_segment, bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 30 AS bin_low,
        if(bin_no = 30, high, low + (high - low) * bin_no / 30) AS bin_high,
        bin_no = if(low = high, 1, 30) AS is_closed
    FROM ranges, range(1, 31) AS numbers(bin_no))
SELECT bins.clv_segment, bin_no, bin_low, bin_high, count(score) AS n_customers
FROM bins LEFT JOIN tiered
    ON bins.clv_segment = tiered.clv_segment AND score >= bin_low AND (score < bin_high OR is_closed)
GROUP BY ALL
"""

TIER_HISTOGRAM_SQL = f"""
WITH {TIERED_SCORES_CTE},
{HISTOGRAM_TEMPLATE.format(low="min(min(score)) OVER ()", high="max(max(score)) OVER ()")}
"""


def tier_histogram_own_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin score histogram per tier over that tier's own score range."""
    return charts.histogram(load_tiered_scores(spark, data_dir), shared_range=False)


TIER_HISTOGRAM_OWN_RANGE_SQL = f"""
WITH {TIERED_SCORES_CTE},
{HISTOGRAM_TEMPLATE.format(low="min(score)", high="max(score)")}
"""


def export_tier_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tiered customers and per-tier statistics under a run timestamp, and return the statistics."""
    return export_tier_report(
        spark,
        get_input_path(data_dir, CUSTOMER_SCORES),
        get_unique_folder(spark, "export"),
    ).table


EXPORT_TIER_REPORT_JOB_SQL = f"""
WITH {TIERED_SCORES_CTE}
SELECT clv_segment, count(score) AS n_scored, avg(score) AS mean_clv, median(score) AS median_clv,
    stddev_samp(score) AS std_clv, min(score) AS min_clv, max(score) AS max_clv, coalesce(sum(score), 0) AS total_clv
FROM tiered GROUP BY clv_segment
"""


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per tier transition between their baseline and latest scores."""
    return scores.compute_tier_migration(
        table(spark, data_dir, CUSTOMER_SCORES), table(spark, data_dir, SCORE_UPDATES)
    )


TIER_MIGRATION_SQL = f"""
WITH {STANDINGS_CTE},
origins AS (
    SELECT standings.*, if(old_clv IS NULL, 'New', {TIER_TEMPLATE.format(score="old_clv")}) AS from_segment
    FROM standings, (SELECT {THRESHOLDS_TEMPLATE.format(score="old_clv")} FROM standings))
SELECT from_segment, {TIER_TEMPLATE.format(score="new_clv")} AS to_segment,
    count(*) AS n_customers, sum(old_clv) AS total_old, sum(new_clv) AS total_new
FROM origins, (SELECT {THRESHOLDS_TEMPLATE.format(score="new_clv")} FROM standings)
GROUP BY ALL
"""


def tiers_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier web customers by the CLV target computed directly from raw invoice lines, without a model."""
    return tiers.with_tiers(
        with_target(load_web_customers(spark, data_dir)).select("customer_id", "clv"),
        "clv",
    )


TIERS_FROM_TRANSACTIONS_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT customer_id, clv, {TIER_TEMPLATE.format(score="clv")} AS clv_segment
FROM customers, (SELECT {THRESHOLDS_TEMPLATE.format(score="clv")} FROM customers)
"""


def country_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier web customers within their most recent country, so that each market has its own thresholds."""
    customers_df = with_target(
        features.customer_metrics_with_country(kept_lines(spark, data_dir))
    )
    return tiers.with_tiers_per_group(
        customers_df.select("customer_id", "country", "clv"), "country", "clv"
    )


COUNTRY_VALUE_TIERS_SQL = f"""
WITH {WEB_CUSTOMERS_CTE},
homes AS (
    SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
    FROM kept WHERE country IS NOT NULL GROUP BY customer_id),
located AS (SELECT customer_id, country, clv FROM customers LEFT JOIN homes USING (customer_id)),
markets AS (SELECT country AS market, {THRESHOLDS_TEMPLATE.format(score="clv")} FROM located GROUP BY country)
SELECT located.*, {TIER_TEMPLATE.format(score="clv")} AS clv_segment
FROM located JOIN markets ON country IS NOT DISTINCT FROM market
"""


def tier_purchase_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web customers' purchase metrics by score tier."""
    return tier_reports.purchase_behaviour(
        load_web_customers(spark, data_dir), table(spark, data_dir, CUSTOMER_SCORES)
    )


TIER_PURCHASE_BEHAVIOUR_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}, {TIERED_SCORES_CTE},
best AS (SELECT customer_id, first(clv_segment ORDER BY score DESC NULLS LAST) AS tier FROM tiered GROUP BY customer_id)
SELECT coalesce(tier, 'Unscored') AS clv_segment, count(*) AS n_customers, sum(total_purchase_amount) AS revenue,
    100 * revenue / (SELECT sum(total_purchase_amount) FROM customers) AS revenue_pct,
    avg(avg_order_value) AS mean_order_value, avg(number_of_orders) AS mean_orders, avg(recency) AS mean_recency,
    avg(tenure) AS mean_tenure, avg(frequency) AS mean_frequency
FROM customers LEFT JOIN best USING (customer_id) GROUP BY 1
"""


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier web customers as of 90 days before the latest purchase, and measure each tier's subsequent revenue."""
    return tier_reports.backtest(history.split_at_cutoff(kept_lines(spark, data_dir)))


TIER_BACKTEST_SQL = f"""
WITH {VALID_LINES_CTE},
dated AS (SELECT *, invoice_date <= max(invoice_date) OVER () - INTERVAL 2160 HOUR AS is_past FROM kept),
earlier AS ({CUSTOMER_ROLLUP_TEMPLATE.format(lines="dated WHERE is_past")}),
later AS (SELECT customer_id, sum(total_amount) AS spend FROM dated WHERE NOT is_past GROUP BY customer_id),
summary AS (
    SELECT {TIER_TEMPLATE.format(score="clv")} AS clv_segment,
        count(*) AS n_customers, count(spend) AS n_returned, coalesce(sum(spend), 0) AS future_revenue
    FROM earlier LEFT JOIN later USING (customer_id), (SELECT {THRESHOLDS_TEMPLATE.format(score="clv")} FROM earlier)
    GROUP BY 1)
SELECT *, 100 * future_revenue / nullif(sum(future_revenue) OVER (), 0) AS future_revenue_pct FROM summary
"""


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored customer's percentile tier and k-means segment, with per-tier statistics and profiles."""
    scores_path = get_input_path(data_dir, CUSTOMER_SCORES)
    playbook_path = get_input_path(data_dir, TIER_PLAYBOOK)
    return segment_customers(
        spark, scores_path, playbook_path, get_unique_folder(spark, "segmentation")
    ).table


def kmeans_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scores with k-means for k=3 and k=5, and profile each cluster."""
    return segments.profiles_for_each_k(
        table(spark, data_dir, CUSTOMER_SCORES), ks=(3, 5)
    )


def tier_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare percentile tiers with k-means segments to show where the two methods disagree."""
    return segments.method_agreement(
        segments.with_score_clusters(load_tiered_scores(spark, data_dir))
    )


def behaviour_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trainable customers by recency, order count and spend, and label the clusters by mean CLV."""
    segmented_df = segments.with_behaviour_segments(
        load_trainable_store_customers(spark, data_dir)
    )
    return segmented_df.select("customer_id", "clv", "kmeans_segment")


def choose_segment_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on customers' total spend for k=2 to 6 and write the result with the best silhouette score."""
    return choose_segment_count(
        spark,
        get_input_path(data_dir, CUSTOMER_METRICS),
        get_unique_folder(spark, "segment_count"),
    ).table
