"""All jobs in one namespace. Each is called as ``job(spark, data_dir, ...)``."""

from gridform.plans.datasets.composition import (
    circuit_vocabulary,
    class_balance,
    time_series_folds,
    whole_race_split,
)
from gridform.plans.datasets.export import export_training_csv
from gridform.plans.datasets.profiles import (
    approx_feature_quartiles,
    feature_profile_by_split,
)
from gridform.plans.datasets.splits import prepare_training_splits, training_median_fill
from gridform.plans.end_to_end import sessions_to_picks
from gridform.plans.forecasts.calibration import (
    forecast_calibration,
    recalibrate_forecasts,
)
from gridform.plans.forecasts.classification import (
    approx_roc_auc,
    forecast_class_report,
    forecast_roc_auc,
    threshold_sweep,
)
from gridform.plans.forecasts.favourites import (
    forecast_picks,
    forecast_top_three,
    podium_accuracy_against_grid,
    podium_hits_per_race,
)
from gridform.plans.form.drivers import (
    driver_racecraft,
    driver_recent_form,
    season_form_leaders,
    track_specialization,
)
from gridform.plans.form.features import build_form_features, leak_free_features
from gridform.plans.form.refresh import refresh_form_features
from gridform.plans.form.teams import (
    team_form,
    team_pace_against_field,
    teammate_comparison,
)
from gridform.plans.history.archive import (
    build_features_from_archive,
    import_processed_files,
    load_history_archive,
    repair_constructor_ids,
    union_archive_and_history,
)
from gridform.plans.history.build import build_race_history
from gridform.plans.history.corrections import upsert_result_corrections
from gridform.plans.history.export import export_history_csv
from gridform.plans.laps.estimates import (
    approx_distinct_drivers,
    approx_lap_time_quantiles,
)
from gridform.plans.laps.season_store import store_laps_by_season
from gridform.plans.laps.summary import lap_summary, pit_stop_durations
from gridform.plans.ratings.lineage import team_lineage
from gridform.plans.ratings.strength import driver_and_car_effects, driver_strength
from gridform.plans.reports.qualifying import qualifying_gap_to_pole
from gridform.plans.reports.results import (
    driver_season_summary,
    grid_podium_rates,
    race_team_codes,
    status_breakdown,
)
from gridform.plans.scoring.diagnostics import (
    saved_model_feature_reliance,
    saved_model_loss_curve,
)
from gridform.plans.scoring.evaluation import (
    align_model_inputs,
    evaluate_saved_model,
    score_race_history,
)
from gridform.plans.serving.explanations import explain_predictions
from gridform.plans.serving.picks import next_race_picks, predict_winners
from gridform.plans.serving.prediction_input import (
    build_prediction_input,
    export_serving_csv,
    train_serve_skew,
)
from gridform.plans.serving.sheet_files import load_sheet_files
from gridform.plans.serving.sheets import (
    export_entry_sheets,
    sheet_gaps_filled,
    validate_entry_sheets,
)
from gridform.plans.serving.snapshots import (
    backfill_serving_form,
    entrant_recent_history,
)
from gridform.plans.training.alternatives import (
    logistic_podium_baseline,
    train_race_winner_model,
    walk_forward_backtest,
)
from gridform.streaming.laps import stream_lap_summary, stream_lap_windows
from gridform.streaming.monitoring import stream_forecast_confusion
from gridform.streaming.predictions import stream_sheet_predictions
from gridform.streaming.retraining import stream_retrain_model
from gridform.streaming.sessions import (
    stream_driver_form,
    stream_gap_to_pole,
    stream_race_qualifying_join,
)

__all__ = [
    "align_model_inputs",
    "approx_distinct_drivers",
    "approx_feature_quartiles",
    "approx_lap_time_quantiles",
    "approx_roc_auc",
    "backfill_serving_form",
    "build_features_from_archive",
    "build_form_features",
    "build_prediction_input",
    "build_race_history",
    "circuit_vocabulary",
    "class_balance",
    "driver_and_car_effects",
    "driver_racecraft",
    "driver_recent_form",
    "driver_season_summary",
    "driver_strength",
    "entrant_recent_history",
    "evaluate_saved_model",
    "explain_predictions",
    "export_entry_sheets",
    "export_history_csv",
    "export_serving_csv",
    "export_training_csv",
    "feature_profile_by_split",
    "forecast_calibration",
    "forecast_class_report",
    "forecast_picks",
    "forecast_roc_auc",
    "forecast_top_three",
    "grid_podium_rates",
    "import_processed_files",
    "lap_summary",
    "leak_free_features",
    "load_history_archive",
    "load_sheet_files",
    "logistic_podium_baseline",
    "next_race_picks",
    "pit_stop_durations",
    "podium_accuracy_against_grid",
    "podium_hits_per_race",
    "predict_winners",
    "prepare_training_splits",
    "qualifying_gap_to_pole",
    "race_team_codes",
    "recalibrate_forecasts",
    "refresh_form_features",
    "repair_constructor_ids",
    "saved_model_feature_reliance",
    "saved_model_loss_curve",
    "score_race_history",
    "season_form_leaders",
    "sessions_to_picks",
    "sheet_gaps_filled",
    "status_breakdown",
    "store_laps_by_season",
    "stream_driver_form",
    "stream_forecast_confusion",
    "stream_gap_to_pole",
    "stream_lap_summary",
    "stream_lap_windows",
    "stream_race_qualifying_join",
    "stream_retrain_model",
    "stream_sheet_predictions",
    "team_form",
    "team_lineage",
    "team_pace_against_field",
    "teammate_comparison",
    "threshold_sweep",
    "time_series_folds",
    "track_specialization",
    "train_race_winner_model",
    "train_serve_skew",
    "training_median_fill",
    "union_archive_and_history",
    "upsert_result_corrections",
    "validate_entry_sheets",
    "walk_forward_backtest",
    "whole_race_split",
]
