"""Validate sketches against exact results, and models against simple baselines on held-out data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import get_named_queries
from tallyhouse.customers import recommendations, segments
from tallyhouse.customers.queries import AS_OF, MODELS_AS_OF
from tallyhouse.customers.star import Star
from tallyhouse.operators.regression import LogisticModel
from tallyhouse.salary import benchmark
from tallyhouse.sales import forecast
from tallyhouse.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.frames import to_multiset, order, make_star, table, make_sales_line


@pytest.fixture
def result(spark, medium_tables):
    return lambda name: to_pandas(get_named_queries()[name](spark, medium_tables))


@pytest.fixture
def sql(medium_tables):
    connection = connect_duckdb(medium_tables)
    return lambda statement: connection.sql(statement).df()


@pytest.fixture
def star(spark, medium_tables):
    return Star.read(spark, medium_tables)


def to_pandas(df):
    decimal_casts = {
        name: F.col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def drop_future_facts(star):
    return replace(
        star,
        orders=star.orders.where(F.col("order_date") <= MODELS_AS_OF),
        conversions=star.conversions.where(F.col("conversion_date") <= MODELS_AS_OF),
    )


def assert_same_predictions(left, right, keys, column):
    pd.testing.assert_series_equal(
        *[pdf.set_index(keys)[column].sort_index() for pdf in (left, right)], rtol=1e-6
    )


def assert_quantiles_within(row, values, rank_error):
    assert (row.min_value, row.max_value) == (values.min(), values.max())
    for name in (name for name in row._fields if name[0] == "p"):
        quantile = int(name[1:]) / 100
        estimate = getattr(row, name)
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


class TestModels:
    def test_demand_forecast_beats_trailing_mean_without_data_leakage(
        self, spark, medium_tables, sql
    ):
        start = date(2023, 2, 1)
        sales_df = read_table(spark, medium_tables, "bakery_sales")
        forecast_pdf = to_pandas(forecast.forecast_demand(sales_df, start))
        baseline_pdf = sql(
            """
            SELECT article, coalesce(sum(quantity), 0) / 28 AS mean_units FROM bakery_sales
            WHERE article IS NOT NULL AND sale_date BETWEEN '2023-01-04' AND '2023-01-31' GROUP BY ALL"""
        )
        joined_pdf = forecast_pdf.merge(baseline_pdf)
        assert (
            len(forecast_pdf) == len(joined_pdf) == 28 * len(baseline_pdf)
            and (forecast_pdf.forecast_units >= 0).all()
        )
        squared_errors = [
            ((joined_pdf[name] - joined_pdf.actual_units) ** 2).sum()
            for name in ("forecast_units", "mean_units")
        ]
        assert squared_errors[0] < squared_errors[1]
        history_only_pdf = to_pandas(
            forecast.forecast_demand(sales_df.where(F.col("sale_date") < start), start)
        )
        assert_same_predictions(
            forecast_pdf, history_only_pdf, ["article", "sale_date"], "forecast_units"
        )

    def test_demand_forecast_ignores_single_day_outlier(self, spark):
        days = pd.date_range("2021-12-01", "2023-01-31").strftime("%Y-%m-%d")
        lines = [
            make_sales_line(
                1, "BUN", 90_000 if day == "2022-02-10" else 30, "1.00", day
            )
            for day in days
        ]
        forecast_pdf = to_pandas(
            forecast.forecast_demand(
                table(spark, "bakery_sales", lines), date(2023, 2, 1)
            )
        )
        assert list(forecast_pdf.forecast_units) == pytest.approx([30] * 28)

    def test_demand_forecast_learns_seasonality_from_all_prior_years(self, spark):
        days = pd.date_range("2020-12-02", "2023-01-31").strftime("%Y-%m-%d")
        lines = [
            make_sales_line(
                1, "BUN", 60 if "2021-02-03" <= day < "2021-03-03" else 30, "1.00", day
            )
            for day in days
        ]
        forecast_pdf = to_pandas(
            forecast.forecast_demand(
                table(spark, "bakery_sales", lines), date(2023, 2, 1)
            )
        )
        assert list(forecast_pdf.forecast_units) == pytest.approx([45] * 28)

    def test_salary_trend_fits_long_history_and_ignores_mistyped_year(self, spark):
        salaries = [
            (year, 200_000 / 1.03 ** (2020 - year)) for year in range(1990, 2020)
        ] * 3 + [(19, 150_000)]
        rows = [
            {"record_id": n, "pay_year": str(year), "salary": f"{salary:.2f}"}
            for n, (year, salary) in enumerate(salaries)
        ]
        records_df = table(
            spark, "salary_records", [*rows, {"record_id": -1, "pay_year": "2020"}]
        )
        estimates_df = benchmark.estimate_salaries(
            records_df, 2020, benchmark.fit_salary_model(records_df, 2020)
        )
        assert estimates_df.first().estimated_salary == pytest.approx(
            200_000, rel=0.001
        )

    def test_logistic_model_fits_small_dataset(self, spark):
        df = spark.range(4).selectExpr("double(id) AS rising", "1.0D AS constant")
        model = LogisticModel.fit(df, df.columns, F.col("rising") > 1)
        low, *_, high = [row[0] for row in df.select(model.prediction()).collect()]
        assert low < 0.1 and high > 0.9

    def test_rfm_segments_have_low_within_cluster_variance(self, star):
        segments_pdf = to_pandas(segments.assign_rfm_segments(star, AS_OF))
        log_features = np.log1p(
            segments_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
        )
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(segments_pdf.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (
            distances[segments_pdf.index, segments_pdf.segment].sum()
            <= 0.3 * (scaled_features**2).to_numpy().sum()
        )
        assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97

    def test_recommends_only_remaining_unpurchased_product(self, spark):
        star = make_star(
            spark, orders=[order(n, 1, "2023-01-02", fk_product=n) for n in (1, 3)]
        )
        assert to_multiset(
            recommendations.recommend(star, MODELS_AS_OF)
        ) == to_multiset([(101, 1, 2, False)])

    def test_cooccurrence_with_top_product_ignores_gap_between_purchases(self, spark):
        histories = {1: [1, *range(1, 12), 20], 2: [1, *range(1, 12)], 3: [15], 4: [15]}
        purchases = [
            (customer, product)
            for customer, products in histories.items()
            for product in products
        ]
        orders = [
            order(n, customer, "2023-01-02", fk_product=product)
            for n, (customer, product) in enumerate(purchases)
        ]
        products = table(
            spark,
            "dim_product",
            [{"sk_product": n, "product_name": f"Box {n}"} for n in range(1, 21)],
        )
        actual_df = recommendations.recommend(
            replace(make_star(spark, orders=orders), products=products),
            MODELS_AS_OF,
            k=2,
        )
        assert to_multiset(actual_df.where("customer_id = 102")) == to_multiset(
            [(102, 1, 20, False), (102, 2, 15, False)]
        )
