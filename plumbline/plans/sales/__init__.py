"""Daily store sales: cleaning, diagnostics and forecasts."""

from plumbline.plans.sales.forecasts import (
    order_revenue_backtest,
    sales_arima_forecast,
    sales_forecast_job,
    sales_outlook,
    sales_safety_stock_job,
    sales_sarima_forecast,
    sales_trend_season_forecast,
)
from plumbline.plans.sales.series import (
    profile_sales_csv,
    sales_autocorrelation,
    sales_clean_series,
    sales_fill_report,
    sales_rolling_stats,
    sales_seasonal_decompose,
    sales_stationarity_test,
    sales_year_over_year,
)

__all__ = [
    "order_revenue_backtest",
    "profile_sales_csv",
    "sales_arima_forecast",
    "sales_autocorrelation",
    "sales_clean_series",
    "sales_fill_report",
    "sales_forecast_job",
    "sales_outlook",
    "sales_rolling_stats",
    "sales_safety_stock_job",
    "sales_sarima_forecast",
    "sales_seasonal_decompose",
    "sales_stationarity_test",
    "sales_trend_season_forecast",
    "sales_year_over_year",
]
