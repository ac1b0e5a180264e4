"""Queries and jobs for customer behaviour, RFM segments and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.incremental import cohorts as stored_cohorts
from tallyline.operators import cohorts, customers, rfm, survival
from tallyline.operators.customers import CHURN_DAYS, HEAVY_BUYER_LINES
from tallyline.sources.feed import read_feed
from tallyline.sources.order_lines import read_order_lines
from tallyline.stats.histogram import BINS
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore, publish


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_totals(read_order_lines(spark, data_dir))


def _load_customer_metrics(
    spark: SparkSession, data_dir: str, count_orders: bool = False
) -> DataFrame:
    return customers.customer_metrics(read_order_lines(spark, data_dir), count_orders)


def _load_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.aggregate_customer_months(read_order_lines(spark, data_dir))


def customer_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for line count, order count and spend per customer.

    The gap between mean and median shows how much a few large customers skew the distribution.
    """
    return customers.metric_summary(_load_customer_totals(spark, data_dir))


def purchase_frequency_histogram(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Build an equal-width histogram of customer purchase frequency.

    Frequency is a customer's number of order lines.
    """
    frequencies = materialize(
        _load_customer_totals(spark, data_dir).select("frequency")
    )
    return customers.frequency_histogram(frequencies, bins)


def top_customers(
    spark: SparkSession, data_dir: str, by_frequency: int = 10, by_gmv: int = 20
) -> DataFrame:
    """Return the top customers by order line count and by GMV.

    A customer can be in both rankings, and every row has both metrics.
    """
    limits = {"frequency": by_frequency, "gmv": by_gmv}
    return customers.top_customers(_load_customer_totals(spark, data_dir), limits)


def customer_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its customer's recency, frequency, spend and cohort.

    Use this table to compare amounts and prices by customer type and by warehouse. Guest lines are
    excluded.
    """
    lines = read_order_lines(spark, data_dir)
    return customers.enriched_lines(lines, customers.customer_metrics(lines))


def retention_churn_rates(
    spark: SparkSession,
    data_dir: str,
    churn_days: int = CHURN_DAYS,
    heavy_lines: int = HEAVY_BUYER_LINES,
) -> DataFrame:
    """Return a single-row summary of customer retention and churn.

    Counts repeat customers, those inactive for more than ``churn_days`` and heavy buyers with at
    least ``heavy_lines`` lines. Retention and churn can overlap, so they need not sum to 100%.
    """
    metrics = _load_customer_metrics(spark, data_dir, count_orders=True)
    return customers.retention_churn_rates(metrics, churn_days, heavy_lines)


def churned_customers(
    spark: SparkSession, data_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the customers who have been inactive for more than ``churn_days``.

    Inactivity is measured as of the latest date in the data, not the current date.
    """
    return customers.churned(_load_customer_metrics(spark, data_dir), churn_days)


def monthly_churn_history(
    spark: SparkSession, data_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the customer count and churn rate for each month.

    Each month is computed point-in-time, as of its end. Counts of new and reactivated customers
    explain the month-over-month change.
    """
    return customers.churn_history(_load_customer_months(spark, data_dir), churn_days)


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier time-to-repurchase curves for first-time and repeat customers.

    ``survival`` is the share that has not repurchased after ``wait_days``; customers with no next
    purchase yet are right-censored. Its decline after 90 days shows how many customers classified
    as churned eventually return.
    """
    return survival.repurchase_curves(read_order_lines(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per day, week, month and year.

    Distinct counts are not additive across days, but the small daily sketches this job publishes
    are mergeable, so any other date range can be estimated without rescanning the order lines.
    """
    sketches = customers.daily_customer_sketches(read_order_lines(spark, data_dir))
    return customers.active_customers_by_period(
        publish("daily_customer_sketches", sketches, output_dir)
    )


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to six segments by recency, frequency and monetary value.

    Each metric is scored 1 to 5 by quintile, and fixed rules map the scores to segments for
    targeted marketing.
    """
    with TableStore(spark, output_dir).commit() as commit:
        segmented = commit.replace(
            "rfm_segmentation", rfm.segments(_load_customer_metrics(spark, data_dir))
        )
        commit.replace("rfm_segment_counts", rfm.segment_counts(segmented))
    return segmented


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each RFM segment.

    ``as_coded`` applies the segment rules literally; ``recent_is_best`` reverses the recency score
    first, so that champions are recent buyers.
    """
    return rfm.segment_counts(rfm.segments(_load_customer_metrics(spark, data_dir)))


def sample_segmented_customers(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``n`` customers at random to spot-check their segments.

    Sampling is uniform and deterministic for a given seed.
    """
    return rfm.sample_customers(
        rfm.segments(_load_customer_metrics(spark, data_dir)), n, seed
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compare each customer's RFM segment with the one they had ``days`` earlier.

    The count and share of each transition show which segments retain their customers and where the
    rest migrate.
    """
    return rfm.segment_migration(read_order_lines(spark, data_dir), days)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile boundaries, without ranking them.

    This is cheaper than exact scoring. Results differ only near a boundary and for tied
    frequencies, which always share a score here.
    """
    return rfm.approx_scores(_load_customer_metrics(spark, data_dir))


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize recency, frequency and monetary value as z-scores.

    Required for clustering, where unscaled monetary value would dominate the distance metric.
    """
    return rfm.standardized(_load_customer_metrics(spark, data_dir))


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between recency, frequency and monetary value.

    Each order line is one observation of its customer, so customers are weighted by line count.
    """
    return rfm.correlation(_load_customer_metrics(spark, data_dir))


def cohort_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish retention and spend by monthly acquisition cohort and months since first purchase.

    Comparing cohorts at the same age shows whether newer customers stay longer and spend more.
    """
    with TableStore(spark, output_dir).commit() as commit:
        cohort_table = commit.replace(
            "cohort_analysis",
            cohorts.build_cohort_table(_load_customer_months(spark, data_dir)),
        )
        commit.replace("cohort_period_summary", cohorts.summarize_periods(cohort_table))
    return cohort_table


def cohort_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cohorts by period to produce the average retention curve.

    Cohorts are weighted equally and excluded from periods in which they had no activity.
    """
    return cohorts.summarize_periods(
        cohorts.build_cohort_table(_load_customer_months(spark, data_dir))
    )


def cohort_matrix(
    spark: SparkSession, data_dir: str, measure: str = "retention"
) -> DataFrame:
    """Pivot a cohort measure for a heat map, with one row per cohort and one column per period.

    ``measure`` is any numeric column of ``cohort_analysis``.
    """
    cohort_table = materialize(
        cohorts.build_cohort_table(_load_customer_months(spark, data_dir))
    )
    return cohorts.cohort_matrix(cohort_table, measure)


def refresh_cohorts_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new lines into the stored cohort table, in batches by delivery month.

    The history is read only on the first run. The result always matches a full rebuild, even when a
    late-arriving line moves a customer to an earlier cohort.
    """
    store = TableStore(spark, output_dir)
    stored_cohorts.bootstrap_from_history(store, read_order_lines(spark, data_dir))
    stored_cohorts.apply_feed(store, read_feed(spark, data_dir))
    return stored_cohorts.read_cohorts(store)
