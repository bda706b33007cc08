"""Registry of jobs, keyed by name."""

from starcast.plans import preparation_run
from starcast.plans.audits import raw_tables
from starcast.plans.businesses import (
    feature_sets,
    listings,
    preparation,
    rating_models,
    regressions,
    tree_insights,
)
from starcast.plans.exchange import csv_jobs
from starcast.plans.forecasts import drift, ratings, stack_studies
from starcast.plans.reviews import (
    classification,
    experiments,
    exploration,
    features,
    sentiment,
    spectra,
    vocabularies,
    votes_and_length,
    wording,
)
from starcast.plans.users import deviation
from starcast.streaming import aggregates, scoring, upsert

JOBS = {
    job.__name__: job
    for job in (
        csv_jobs.review_csv_ingest,
        csv_jobs.business_csv_ingest,
        csv_jobs.review_csv_export,
        raw_tables.raw_table_profile,
        raw_tables.duplicate_key_report,
        raw_tables.unlisted_business_references,
        raw_tables.hours_reconciliation,
        raw_tables.list_column_entries,
        feature_sets.business_indicator_features,
        listings.opening_intervals,
        listings.elapsed_weekly_hours,
        listings.location_frequencies,
        listings.geo_rating_grid,
        listings.attribute_screening,
        listings.attribute_level_counts,
        listings.incomplete_attribute_businesses,
        listings.tip_count_frequencies,
        preparation.combined_business_table,
        preparation.business_weekly_hours,
        preparation.missing_hours_imputation,
        preparation.checkin_totals,
        preparation.clean_business_attributes,
        preparation.business_feature_table,
        rating_models.business_forest_holdout,
        rating_models.tip_and_checkin_ablation,
        rating_models.subsampled_forest_ratings,
        rating_models.conditional_inference_forest,
        rating_models.forest_rating_classes,
        rating_models.subsampled_forest_classes,
        rating_models.conditional_forest_classes,
        rating_models.business_lasso_path,
        rating_models.business_lasso_holdout,
        rating_models.business_model_comparison,
        regressions.city_rating_regression,
        regressions.hours_and_status_regressions,
        regressions.hours_regression_diagnostics,
        regressions.attribute_rating_regression,
        regressions.attribute_regression_diagnostics,
        tree_insights.forest_out_of_bag_predictions,
        tree_insights.attribute_forest_predictions,
        tree_insights.forest_impurity_importance,
        tree_insights.forest_permutation_importance,
        tree_insights.state_permutation_importance,
        tree_insights.class_forest_permutation_importance,
        tree_insights.feature_elimination_curve,
        tree_insights.rating_regression_tree,
        classification.review_star_classifier,
        classification.classifier_feature_weights,
        classification.classifier_penalty_curve,
        classification.classifier_lasso_path,
        classification.review_text_rating_rollup,
        experiments.business_holdout_split,
        experiments.review_cv_folds,
        experiments.vote_and_length_ablation,
        experiments.reviewer_deviation_ablation,
        experiments.classifier_confusion_report,
        experiments.holdout_business_predictions,
        experiments.experiment_metrics_log,
        exploration.review_exploration_report,
        features.review_model_features,
        sentiment.review_sentiment,
        sentiment.review_sentiment_by_stars,
        sentiment.approx_sentiment_quartiles,
        sentiment.business_tip_sentiment,
        sentiment.tip_sentiment_by_rating,
        spectra.review_feature_spectrum,
        spectra.review_low_rank_projection,
        spectra.wide_vocabulary_spectrum,
        vocabularies.stemmed_reviews,
        vocabularies.stemmed_lexicon,
        vocabularies.review_vocabulary,
        vocabularies.sentiment_vocabulary,
        vocabularies.sentiment_context_vocabulary,
        vocabularies.document_term_counts,
        vocabularies.context_term_counts,
        votes_and_length.vote_count_frequencies,
        votes_and_length.stars_by_vote_flag,
        votes_and_length.mean_stars_by_cool_votes,
        votes_and_length.vote_flag_regressions,
        votes_and_length.vote_flag_residuals,
        votes_and_length.review_length_regressions,
        votes_and_length.review_length_residuals,
        wording.clean_review_text,
        wording.review_content_tokens,
        wording.word_counts_by_stars,
        wording.ngram_counts_by_stars,
        wording.top_terms_by_stars,
        wording.lexicon_terms_by_stars,
        wording.approx_distinct_terms,
        wording.approx_frequent_phrases,
        deviation.reviewer_deviation,
        deviation.reviewer_features,
        deviation.reviewer_deviation_regression,
        deviation.reviewer_regression_diagnostics,
        deviation.reviewer_ridge_path,
        deviation.reviewer_lasso_path,
        deviation.reviewer_deviation_models,
        ratings.business_rating_forecast,
        ratings.cross_fitted_rating_forecast,
        ratings.saved_model_scoring,
        ratings.rating_forecast_backtest,
        ratings.tip_stack_forecast,
        drift.train_test_drift_report,
        stack_studies.rating_stack_least_squares,
        stack_studies.rating_stack_huber,
        stack_studies.rating_stack_diagnostics,
        stack_studies.stack_added_variable_residuals,
        stack_studies.review_count_added_variable_residuals,
        stack_studies.stack_count_ablation,
        stack_studies.trained_stack_report,
        preparation_run.resumable_preparation_run,
        aggregates.stream_tip_sentiment,
        aggregates.stream_reviewer_deviation,
        aggregates.stream_monthly_sentiment,
        scoring.stream_review_scoring,
        upsert.stream_review_upsert,
    )
}
