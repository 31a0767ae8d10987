"""Registry of the package's jobs, by group and by name."""

from cartilha.plans.analysis.calibration import calibrate_weights
from cartilha.plans.analysis.circumstances import income_gradient, peer_benchmark
from cartilha.plans.analysis.decomposition import (
    change_decomposition,
    inequality_decomposition,
)
from cartilha.plans.analysis.geography import (
    indicator_by_geography,
    inequality_by_territory,
)
from cartilha.plans.analysis.reach import approx_distinct_counts
from cartilha.plans.analysis.schools import school_indicator
from cartilha.plans.analysis.scores import approx_score_quantiles, cut_sensitivity
from cartilha.plans.analysis.target_levels import (
    state_targets_vs_results,
    targets_at_three_levels,
)
from cartilha.plans.analysis.target_progress import (
    priority_municipalities,
    target_revisions,
    target_trajectory,
)
from cartilha.plans.analysis.uncertainty import bootstrap_indicator_interval
from cartilha.plans.bronze.catalog import bronze_register_tables
from cartilha.plans.bronze.ingest import bronze_batch_ingest, bronze_reload_year
from cartilha.plans.gold.attainment import gold_state_summary, gold_targets_vs_results
from cartilha.plans.gold.build import gold_full_build, gold_quality_report
from cartilha.plans.gold.catalog import register_derived_tables
from cartilha.plans.gold.evolution import gold_indicator_evolution
from cartilha.plans.gold.export import gold_indicator_export
from cartilha.plans.incremental.indicator import refresh_indicator_incrementally
from cartilha.plans.incremental.pooling import (
    dedup_streamed_pupils,
    merge_batch_and_stream,
)
from cartilha.plans.incremental.upsert import upsert_streamed_pupils
from cartilha.plans.models.enrichment import enriched_risk_model
from cartilha.plans.models.features import municipal_features
from cartilha.plans.models.forecast import forecast_accuracy, forecast_indicator
from cartilha.plans.models.profiles import cluster_vulnerability
from cartilha.plans.models.risk import (
    evaluate_risk_ranking,
    predict_target_miss,
    risk_accuracy,
)
from cartilha.plans.quality.coverage import check_coverage
from cartilha.plans.quality.double_counting import (
    check_consolidated_grain,
    check_network_levels,
)
from cartilha.plans.quality.literacy import (
    check_cut_divergence,
    check_official_indicator,
)
from cartilha.plans.quality.raw import (
    check_constant_columns,
    check_not_null,
    check_relationships,
    check_rows_by_year,
    check_unique_grain,
    check_unreadable_values,
)
from cartilha.plans.quality.reconcile import (
    reconcile_municipal_rates,
    reconcile_public_aggregate,
    reconcile_state_rates,
)
from cartilha.plans.quality.repeats import redelivery_report, repeated_pupil_audit
from cartilha.plans.refresh import end_to_end_refresh
from cartilha.plans.releases import indicator_beside_published, refresh_and_compare
from cartilha.plans.silver.build import silver_full_build
from cartilha.plans.silver.consolidated import (
    consolidated_year_state_read,
    silver_consolidated,
)
from cartilha.plans.silver.directory import silver_directory
from cartilha.plans.silver.indicator import silver_indicator, silver_quality_by_year
from cartilha.plans.silver.published import silver_municipal_results, silver_states
from cartilha.plans.silver.pupils import silver_pupils
from cartilha.plans.silver.targets import (
    current_municipal_targets,
    silver_municipal_targets,
    silver_national_targets,
    silver_state_targets,
)
from cartilha.streaming.compaction import stream_land_and_compact
from cartilha.streaming.hybrid import hybrid_indicator_refresh
from cartilha.streaming.landing import (
    stream_drop_redeliveries,
    stream_land_submissions,
    stream_landing_report,
    stream_rejected_messages,
)
from cartilha.streaming.live import stream_best_row_per_pupil, stream_live_indicator
from cartilha.streaming.monitors import stream_arrival_delay, stream_hourly_submissions
from cartilha.streaming.progress import stream_collection_progress
from cartilha.streaming.publish import publish_state_events, replay_pupils_as_events
from cartilha.streaming.sessions import stream_school_sessions

JOB_GROUPS = {
    "Raw layer": (
        bronze_batch_ingest,
        bronze_register_tables,
        bronze_reload_year,
    ),
    "Cleaned layer": (
        consolidated_year_state_read,
        current_municipal_targets,
        silver_consolidated,
        silver_directory,
        silver_full_build,
        silver_indicator,
        silver_municipal_results,
        silver_municipal_targets,
        silver_national_targets,
        silver_pupils,
        silver_quality_by_year,
        silver_state_targets,
        silver_states,
    ),
    "Analytic layer": (
        gold_full_build,
        gold_indicator_evolution,
        gold_indicator_export,
        gold_quality_report,
        gold_state_summary,
        gold_targets_vs_results,
        register_derived_tables,
    ),
    "Whole refresh": (
        end_to_end_refresh,
        indicator_beside_published,
        refresh_and_compare,
    ),
    "Streaming": (
        hybrid_indicator_refresh,
        publish_state_events,
        replay_pupils_as_events,
        stream_arrival_delay,
        stream_best_row_per_pupil,
        stream_collection_progress,
        stream_drop_redeliveries,
        stream_hourly_submissions,
        stream_land_and_compact,
        stream_land_submissions,
        stream_landing_report,
        stream_live_indicator,
        stream_rejected_messages,
        stream_school_sessions,
    ),
    "Batch and stream together": (
        dedup_streamed_pupils,
        merge_batch_and_stream,
        refresh_indicator_incrementally,
        upsert_streamed_pupils,
    ),
    "Quality": (
        check_consolidated_grain,
        check_constant_columns,
        check_coverage,
        check_cut_divergence,
        check_network_levels,
        check_not_null,
        check_official_indicator,
        check_relationships,
        check_rows_by_year,
        check_unique_grain,
        check_unreadable_values,
        reconcile_municipal_rates,
        reconcile_public_aggregate,
        reconcile_state_rates,
        redelivery_report,
        repeated_pupil_audit,
    ),
    "Analysis": (
        approx_distinct_counts,
        approx_score_quantiles,
        bootstrap_indicator_interval,
        calibrate_weights,
        change_decomposition,
        cut_sensitivity,
        income_gradient,
        indicator_by_geography,
        inequality_by_territory,
        inequality_decomposition,
        peer_benchmark,
        priority_municipalities,
        school_indicator,
        state_targets_vs_results,
        target_revisions,
        target_trajectory,
        targets_at_three_levels,
    ),
    "Models": (
        cluster_vulnerability,
        enriched_risk_model,
        evaluate_risk_ranking,
        forecast_accuracy,
        forecast_indicator,
        municipal_features,
        predict_target_miss,
        risk_accuracy,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}

# Data quality checks whose output has a `passed` column.
CHECK_JOBS = (
    check_not_null,
    check_official_indicator,
    check_rows_by_year,
    check_unique_grain,
)
