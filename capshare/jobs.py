"""Job registry, grouped by subject. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from __future__ import annotations

from capshare.incremental.contracts import current_contract_upsert
from capshare.incremental.games import games_upsert
from capshare.incremental.ledger import ledger_incremental_merge
from capshare.incremental.panel import refresh_team_panel, team_panel_season_refresh
from capshare.models import (
    analysis,
    association,
    draft_response,
    elo,
    fixed_effects,
    forecast,
    imputation,
    margins,
    market_chart,
    pick_curve,
    pooling,
    regression,
    resampling,
    selection,
    styles,
)
from capshare.plans.cap import export, ledger, players, spending
from capshare.plans.contracts import audit, history, identity, in_force, money
from capshare.plans.draft import capital as draft
from capshare.plans.draft import careers, charts, names, returns, sensitivity, trades
from capshare.plans.games import franchises, standings
from capshare.plans.panels import capital, explore, features, franchise, load
from capshare.plans.quality import coverage, feeds, histories, lookups, profile
from capshare.streaming.contracts import stream_cap_charges, stream_team_cap_use
from capshare.streaming.draft import stream_draft_board, stream_pick_signings
from capshare.streaming.games import stream_standings, stream_weekly_results

JOB_GROUPS = {
    "Panels": (
        load.load_all_outputs,
        capital.capital_by_position_year,
        capital.capital_by_position_team_year,
        capital.cap_by_position_year,
        capital.cap_by_position_team_year,
        capital.draft_by_position_year,
        capital.draft_by_position_team_year,
        explore.vdu_vs_rest,
        explore.position_vs_rest,
        franchise.franchise_panel,
        franchise.allocation_cube,
        franchise.position_share_trend,
        features.team_season_features,
        features.rolling_draft_capital,
    ),
    "Contracts": (
        history.contracts_with_history,
        history.contract_years,
        audit.missing_history_audit,
        audit.missing_history_coverage,
        audit.audit_review_sample,
        audit.approx_guarantee_quantiles,
        in_force.charge_contract_in_force,
        identity.player_identity_groups,
        money.contract_cap_shares,
    ),
    "Cap": (
        ledger.cap_charges,
        ledger.cap_ledger,
        export.ledger_csv_roundtrip,
        spending.top_cap_charges,
        spending.cap_concentration,
        spending.position_charge_distribution,
        spending.position_spend_standing,
        players.player_team_spells,
        players.roster_continuity,
        players.approx_player_counts,
    ),
    "Draft": (
        charts.pick_value_chart,
        charts.html_table_cells,
        charts.page_pick_values,
        draft.draft_capital,
        draft.draft_capital_from_page,
        draft.team_draft_capital,
        sensitivity.chart_sensitivity,
        returns.pick_cap_return,
        careers.career_survival,
        returns.homegrown_cap_share,
        names.pick_name_matches,
        trades.draft_pick_trades,
        trades.pick_ownership_chains,
    ),
    "Games": (
        standings.game_outcomes,
        standings.team_season_record,
        standings.win_pct_season,
        franchises.played_games,
        franchises.franchise_standings,
        franchises.strength_of_schedule,
    ),
    "Quality": (
        feeds.contract_feed_validation,
        feeds.game_feed_validation,
        feeds.draft_feed_validation,
        profile.feed_profile,
        lookups.lookup_set_load,
        lookups.unmapped_labels,
        lookups.label_suggestions,
        histories.history_total_check,
        histories.history_conflicts,
        coverage.cap_reconciliation,
        coverage.team_year_coverage,
        coverage.standings_discrepancies,
    ),
    "Models": (
        analysis.analysis_all_outputs,
        regression.win_regression,
        regression.cap_tradeoffs,
        regression.draft_win_regression,
        regression.draft_effect_test,
        draft_response.draft_cap_response,
        regression.win_regression_diagnostics,
        fixed_effects.win_regression_fixed_effects,
        selection.predictor_collinearity,
        selection.win_model_subset_search,
        selection.win_ridge_cross_validation,
        selection.win_lasso_path,
        resampling.win_regression_bootstrap,
        resampling.allocation_permutation_test,
        association.allocation_win_correlation,
        association.win_pct_by_spend_quintile,
        association.position_spend_curves,
        forecast.season_win_forecast,
        forecast.game_win_model,
        styles.allocation_clusters,
        styles.allocation_components,
        styles.similar_allocations,
        pick_curve.pick_value_curve,
        market_chart.trade_implied_chart,
        imputation.missing_history_imputation,
        pooling.win_regression_pooled_imputation,
        margins.team_margin_ratings,
        elo.team_elo_ratings,
    ),
    "Incremental": (
        games_upsert,
        current_contract_upsert,
        ledger_incremental_merge,
        refresh_team_panel,
        team_panel_season_refresh,
    ),
    "Streaming": (
        stream_standings,
        stream_weekly_results,
        stream_cap_charges,
        stream_team_cap_use,
        stream_draft_board,
        stream_pick_signings,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
