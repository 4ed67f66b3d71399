"""Every job that needs only a session and a source of tables, in one place. The command line offers these."""

from tickmere.lake.replays import (
    interval_prices_view,
    update_chosen_tickers,
    update_incremental,
    update_resume_after_stop,
    update_start_over,
)
from tickmere.lake.views import stats_view, stock_prices_view, unique_date_view
from tickmere.plans.collection.feeds import (
    collect_balance_sheets,
    collect_cash_flows,
    collect_income_statements,
    collect_stock_prices,
    collect_valuation_grids,
    collect_valuation_stats,
)
from tickmere.plans.collection.monitoring import (
    fetch_outcome_report,
    uncollected_tickers,
    valuation_label_drift,
)
from tickmere.plans.landing.bars import compact_latest_bars, merge_landed_prices
from tickmere.plans.landing.dimension import refresh_ticker_summary
from tickmere.plans.landing.files import (
    file_delivery_report,
    land_feed_files,
    rejected_file_lines,
)
from tickmere.plans.market.factors import market_betas, principal_market_factor
from tickmere.plans.market.peers import closest_peers, comoving_groups
from tickmere.plans.market.rankings import daily_top_movers, momentum_backtest
from tickmere.plans.market.sectors import (
    approx_return_quantiles,
    cap_weighted_sector_index,
    sector_daily_breadth,
)
from tickmere.plans.market.twins import approx_twin_series
from tickmere.plans.models.profiles import infer_sectors, valuation_clusters
from tickmere.plans.models.regressions import (
    estimate_market_caps,
    forecast_monthly_volatility,
)
from tickmere.plans.prices.adjustments import (
    adjusted_bars,
    infer_corporate_actions,
    rebase_adjusted_closes,
)
from tickmere.plans.prices.intervals import classify_bar_intervals
from tickmere.plans.prices.requests import (
    request_outcomes,
    resolve_ticker_requests,
    serve_price_requests,
)
from tickmere.plans.prices.resampling import (
    bars_in_range,
    monthly_bars_in_range,
    monthly_growth_matrix,
    weekly_bars,
    weekly_bars_in_range,
)
from tickmere.plans.prices.series import (
    calendar_filled_prices,
    exponential_averages,
    rolling_price_measures,
    ticker_performance,
)
from tickmere.plans.quality.bars import bar_violations, price_gaps, price_revisions
from tickmere.plans.quality.freshness import bar_arrival_delays, frozen_price_stretches
from tickmere.plans.quality.tables import (
    feed_coverage,
    number_parse_profile,
    symbol_conflicts,
)
from tickmere.plans.statements.history import (
    latest_statements_union,
    statement_history,
    statement_restatements,
)
from tickmere.plans.statements.ratios import financial_ratios, statement_cross_checks
from tickmere.plans.universe.history import universe_history
from tickmere.plans.universe.lists import (
    company_identity,
    extract_list_changes,
    extract_ticker_universe,
)
from tickmere.plans.universe.renamings import stitch_renamed_histories
from tickmere.plans.valuation.history import (
    prices_with_valuation_asof,
    valuation_history,
)
from tickmere.plans.valuation.sectors import (
    peer_valuation_ranks,
    sector_valuation_rollup,
    top_companies_by_sector,
    value_screen,
)
from tickmere.streaming.answers import stream_fetch_error_rates, stream_paired_feeds
from tickmere.streaming.bars import (
    stream_distinct_bars,
    stream_price_growth,
    stream_sector_turnover,
)
from tickmere.streaming.ingest import ingest_price_files, ingest_stats_files
from tickmere.streaming.stats import stream_latest_stats

__all__ = [
    "adjusted_bars",
    "approx_return_quantiles",
    "approx_twin_series",
    "bar_arrival_delays",
    "bar_violations",
    "bars_in_range",
    "calendar_filled_prices",
    "cap_weighted_sector_index",
    "classify_bar_intervals",
    "closest_peers",
    "collect_balance_sheets",
    "collect_cash_flows",
    "collect_income_statements",
    "collect_stock_prices",
    "collect_valuation_grids",
    "collect_valuation_stats",
    "comoving_groups",
    "compact_latest_bars",
    "company_identity",
    "daily_top_movers",
    "estimate_market_caps",
    "exponential_averages",
    "extract_list_changes",
    "extract_ticker_universe",
    "feed_coverage",
    "fetch_outcome_report",
    "file_delivery_report",
    "financial_ratios",
    "forecast_monthly_volatility",
    "frozen_price_stretches",
    "infer_corporate_actions",
    "infer_sectors",
    "ingest_price_files",
    "ingest_stats_files",
    "interval_prices_view",
    "land_feed_files",
    "latest_statements_union",
    "market_betas",
    "merge_landed_prices",
    "momentum_backtest",
    "monthly_bars_in_range",
    "monthly_growth_matrix",
    "number_parse_profile",
    "peer_valuation_ranks",
    "price_gaps",
    "price_revisions",
    "prices_with_valuation_asof",
    "principal_market_factor",
    "rebase_adjusted_closes",
    "refresh_ticker_summary",
    "rejected_file_lines",
    "request_outcomes",
    "resolve_ticker_requests",
    "rolling_price_measures",
    "sector_daily_breadth",
    "sector_valuation_rollup",
    "serve_price_requests",
    "statement_cross_checks",
    "statement_history",
    "statement_restatements",
    "stats_view",
    "stitch_renamed_histories",
    "stock_prices_view",
    "stream_distinct_bars",
    "stream_fetch_error_rates",
    "stream_latest_stats",
    "stream_paired_feeds",
    "stream_price_growth",
    "stream_sector_turnover",
    "symbol_conflicts",
    "ticker_performance",
    "top_companies_by_sector",
    "uncollected_tickers",
    "unique_date_view",
    "universe_history",
    "update_chosen_tickers",
    "update_incremental",
    "update_resume_after_stop",
    "update_start_over",
    "valuation_clusters",
    "valuation_history",
    "valuation_label_drift",
    "value_screen",
    "weekly_bars",
    "weekly_bars_in_range",
]
