"""Registry of the jobs available from the CLI."""

from revisit.plans import (
    attention,
    backtest,
    campaigns,
    estimates,
    evaluation,
    features,
    inputs,
    maintenance,
    reports,
    saved_attention,
    saved_trees,
    sequences,
    streams,
    trees,
)

_JOBS = (
    inputs.load_uploads,
    inputs.ingest_log_uploads,
    inputs.csv_type_inference,
    inputs.input_validation,
    inputs.log_clean,
    inputs.packed_activity_unpack,
    inputs.export_reconciliation,
    inputs.user_sample_layout,
    features.feature_matrix,
    features.features_before_cutoff,
    features.tree_inputs,
    features.dense_standardized,
    features.candidate_profiles,
    features.profile_one_hot,
    features.user_features,
    features.merchant_features,
    features.pair_features,
    features.catalog_features,
    features.user_category_features,
    features.pair_calendar_spans,
    features.candidate_affinity,
    sequences.id_vocabularies,
    sequences.log_encoded,
    sequences.candidates_encoded,
    sequences.user_histories,
    sequences.recent_item_histories,
    sequences.history_coverage,
    sequences.sequence_matrix,
    sequences.feature_spec,
    sequences.model_inputs,
    reports.feature_summary,
    reports.label_rates_by_profile,
    reports.merchant_audience,
    reports.merchant_return_rates,
    reports.merchant_monthly_pivot,
    estimates.merchant_distincts_approx,
    estimates.merchant_reach_rollup_approx,
    estimates.column_cardinality_approx,
    estimates.heavy_keys_approx,
    estimates.feature_quantiles_approx,
    estimates.roc_auc_approx,
    evaluation.split_random,
    evaluation.split_tail,
    evaluation.roc_auc,
    evaluation.log_loss,
    evaluation.threshold_report,
    trees.predict_with_trees,
    trees.tree_best_round_scores,
    trees.tree_early_stopping_curve,
    trees.tree_fit_export,
    trees.tree_feature_importance,
    trees.tree_parameter_search,
    trees.logistic_baseline,
    backtest.repurchase_backtest,
    campaigns.lookalike_prospects,
    saved_trees.saved_tree_submission,
    saved_trees.saved_tree_auc_curve,
    saved_trees.saved_tree_early_stop,
    saved_trees.saved_tree_leaf_refit,
    saved_trees.saved_tree_contributions,
    saved_trees.auc_by_merchant,
    saved_trees.score_deciles,
    saved_trees.top_candidates_per_merchant,
    attention.predict_with_attention,
    attention.predict_with_trained_attention,
    attention.attention_fit_resume,
    attention.attention_history_only,
    attention.merchant_embedding_export,
    attention.model_comparison,
    attention.attention_fit_table,
    attention.attention_fit_from_spec,
    attention.attention_scores_from_spec,
    saved_attention.embedding_lookup,
    saved_attention.attention_pool,
    saved_attention.saved_attention_scores,
    maintenance.log_merge,
    maintenance.profile_upsert,
    maintenance.merchant_features_refresh,
    maintenance.vocabulary_extend,
    streams.follow_feed,
)
JOBS = {job.__name__: job for job in _JOBS}
