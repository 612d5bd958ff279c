"""Summary reports and control totals for data loads and pipeline runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.datasets import RISK, Dataset
from barloom.functions.filters import is_one_of
from barloom.functions.groupings import day_bitmask, day_bucket, trade_year
from barloom.functions.measures import round_for_ranking
from barloom.operators.cleaning import is_usable
from barloom.operators.risk import SUBTOTAL_LABEL
from barloom.plans.joins import salted_join
from barloom.settings import DEFAULT_INDICATORS, IndicatorSettings

_ROW_COUNT_COLUMN = "_summed_rows"


def date_range_aggregates() -> list[Column]:
    """Return aggregates for the min and max trade date, as ``first_date`` and ``last_date``."""
    return [
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ]


def summarize_load_by_symbol(raw_df: DataFrame) -> DataFrame:
    """Return the row count, distinct session count and date range for each loaded symbol.

    Distinct dates are counted with 64-day bitmasks. The count is exact, duplicates collapse in the
    partial aggregation, and the shuffle has one row per two months of history, not one per bar.
    """
    trade_date = F.col("trade_date")
    return (
        raw_df.groupBy("symbol", day_bucket(trade_date))
        .agg(
            F.count("*").alias("records"),
            F.bit_or(day_bitmask(trade_date)).alias("days"),
            *date_range_aggregates(),
        )
        .groupBy("symbol")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.bit_count("days")).alias("sessions"),
            *_overall_date_range_aggregates(),
        )
    )


def summarize_load(raw_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Summarize a load in one row: record count, date range and loaded vs. expected symbols."""
    loaded_df = raw_df.groupBy("symbol").agg(
        F.count("*").alias("records"), *date_range_aggregates()
    )
    expected_df = universe_df.select("symbol", F.lit(True).alias("listed")).distinct()
    is_loaded = F.col("records").isNotNull()
    is_expected = F.col("listed").isNotNull()
    return loaded_df.join(expected_df, "symbol", "full").agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        F.count_if(is_expected).alias("symbols_expected"),
        F.count_if(is_expected & is_loaded).alias("symbols_loaded"),
        F.count_if(~is_expected).alias("symbols_unexpected"),
        *_overall_date_range_aggregates(),
    )


def build_extraction_report(
    outcomes_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return one row per extracted symbol plus a total row, distinguished by ``scope``.

    ``outcomes_df`` has each symbol's ``response_id``, ``records`` and date range. Only the ids are
    read from ``responses_df``, to count the failed attempts before the response that was loaded.
    """
    loaded_ids_df = outcomes_df.select(
        "symbol", F.col("response_id").alias("loaded_id")
    )
    attempts_df = responses_df.select("symbol", "response_id")
    failed_df = salted_join(
        attempts_df, loaded_ids_df, ["symbol"], spread_by="response_id"
    ).filter("loaded_id is null or response_id < loaded_id")
    is_total = F.grouping("symbol") == 1
    return (
        outcomes_df.select("symbol", "records", "first_date", "last_date")
        .unionByName(failed_df, allowMissingColumns=True)
        .rollup("symbol")
        .agg(
            F.when(is_total, "total").otherwise("symbol").alias("scope"),
            F.struct(
                F.count("records").alias("symbols_expected"),
                F.count_if(F.col("records") > 0).alias("symbols_loaded"),
                F.count("response_id").alias("failed_attempts"),
                F.sum("records").alias("records"),
                *_overall_date_range_aggregates(),
            ).alias("figures"),
        )
        .select(
            "scope",
            F.coalesce("symbol", F.lit(SUBTOTAL_LABEL)).alias("symbol"),
            "figures.*",
        )
    )


def compute_dataset_totals(bars: DataFrame) -> DataFrame:
    """Return one row with the distinct bar count, symbol count and date range."""
    return summarize_load_by_symbol(bars).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("total_records"),
        F.count("*").alias("symbols"),
        *_overall_date_range_aggregates(),
    )


def control_subtotal_aggregates(dataset: Dataset) -> list[Column]:
    """Return the per-date aggregates required by :func:`compute_control_totals`."""
    control_column = dataset.control_column
    return [
        F.count("*").alias(_ROW_COUNT_COLUMN),
        F.sum(control_column).alias(control_column),
    ]


def compute_control_totals(
    datasets: Mapping[Dataset, DataFrame], by_year: bool = False
) -> DataFrame:
    """Return each dataset's row count, date range and control total to reconcile published data.

    With ``by_year``, return one row per ``trade_year``; undated datasets are reported as year 0.
    Inputs may be pre-aggregated by ``trade_date`` using :func:`control_subtotal_aggregates`.
    """

    def summarize_dataset(dataset: Dataset, df: DataFrame) -> DataFrame:
        if not dataset.is_dated:
            df = df.withColumn("trade_date", F.lit(None).cast("date"))
        group_cols = (
            [F.coalesce(trade_year(), F.lit(0)).alias("trade_year")] if by_year else []
        )
        is_preaggregated = _ROW_COUNT_COLUMN in df.columns
        row_count = (
            F.coalesce(F.sum(_ROW_COUNT_COLUMN), F.lit(0))
            if is_preaggregated
            else F.count("*")
        )
        totals_df = df.groupBy(*group_cols).agg(
            row_count.alias("row_count"),
            *date_range_aggregates(),
            F.sum(dataset.control_column).cast("double").alias("check_total"),
        )
        return totals_df.select(F.lit(dataset.name).alias("dataset"), "*")

    return reduce(
        DataFrame.union, (summarize_dataset(*item) for item in datasets.items())
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name (``dataset``) and ``row_count``."""
    count_dfs = (
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def filter_latest_traded_symbols(raw_df: DataFrame, count: int) -> DataFrame:
    """Filter raw bars to the ``count`` most recently traded symbols.

    The latest ``count`` technical rows all belong to these symbols, so indicators can be skipped
    for the rest.
    """
    last_dates_df = (
        raw_df.filter(is_usable())
        .groupBy("symbol")
        .agg(F.max("trade_date").alias("last"))
    )
    latest_symbols_df = last_dates_df.orderBy(F.desc("last"), "symbol").limit(count)
    return raw_df.filter(
        is_one_of("symbol", (row.symbol for row in latest_symbols_df.collect()))
    )


def get_latest_technical_rows(
    technical_df: DataFrame,
    count: int = 5,
    settings: IndicatorSettings = DEFAULT_INDICATORS,
) -> DataFrame:
    """Return the most recent technical rows with their main indicators."""
    indicator_cols = (settings.signal_average_column, "rsi", "ma_signal", "rsi_signal")
    report_df = technical_df.select(
        "trade_date", "symbol", "close_price", *indicator_cols
    )
    return _top_n(report_df, [F.desc("trade_date"), "symbol"], count)


def get_latest_portfolio_rows(portfolio_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the portfolio metrics for the most recent trade dates."""
    report_df = portfolio_df.select(
        "trade_date",
        "avg_portfolio_price",
        "avg_daily_return",
        "portfolio_volatility",
        "avg_rsi",
    )
    return _top_n(report_df, [F.desc("trade_date")], count)


def build_risk_ranking(risk_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top stocks by annualized return, with their risk metrics."""
    return _top_n_by_return(risk_df, count).select(
        "place",
        "symbol",
        "annualized_return",
        "annualized_volatility",
        "sharpe_ratio",
        "risk_category",
    )


def get_top_performers(risk_df: DataFrame, count: int = 3) -> DataFrame:
    """Return the top stocks for the run summary, with annualized return as a percentage."""
    non_null_df = risk_df.filter(F.col("annualized_return").isNotNull())
    return_pct = F.round(100 * F.col("annualized_return"), 1).alias(
        "annualized_return_pct"
    )
    return _top_n_by_return(non_null_df, count).select(
        "place", "symbol", "company_name", return_pct
    )


def _overall_date_range_aggregates() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _top_n_by_return(risk_df: DataFrame, count: int) -> DataFrame:
    return _top_n(
        risk_df,
        [round_for_ranking("annualized_return").desc_nulls_last(), *RISK.key],
        count,
    )


def _top_n(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows, ranked in ``place``. Each task emits only its local top N."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(count).select(rank, "*")
