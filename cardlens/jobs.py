"""Registry of the named jobs: job name to a function of (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans import (
    annotation,
    catalog,
    events,
    forecasts,
    landed,
    mentions,
    ml,
    pairwise,
    prices,
    profiles,
    snapshots,
    status,
    timelines,
    topics,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch job by name. The streaming jobs run as queries (``cardlens.streaming``)."""
    return {
        "watch_list": prices.watch_list,
        "card_daily_prices": prices.card_daily_prices,
        "recent_card_metrics": prices.recent_card_metrics,
        "watch_alerts": prices.watch_alerts,
        "alert_price_history": prices.alert_price_history,
        "snapshot_price_summary": prices.snapshot_price_summary,
        "tail_outliers": prices.tail_outliers,
        "tail_band_stats": prices.tail_band_stats,
        "bulk_tail_means": prices.bulk_tail_means,
        "bulk_tail_association": prices.bulk_tail_association,
        "percentile_band_variation": prices.percentile_band_variation,
        "band_box_stats": prices.band_box_stats,
        "period_price_changes": prices.period_price_changes,
        "decile_volatility": prices.decile_volatility,
        "first_last_change": prices.first_last_change,
        "top_movers": prices.top_movers,
        "robust_change_bounds": prices.robust_change_bounds,
        "price_column_summary": prices.price_column_summary,
        "price_histogram": prices.price_histogram,
        "price_density_curve": prices.price_density_curve,
        "quantile_bins": prices.quantile_bins,
        "approx_snapshot_quantiles": prices.approx_snapshot_quantiles,
        "latest_pull": prices.latest_pull,
        "standardize_card_names": prices.standardize_card_names,
        "daily_catalog_snapshot": catalog.daily_catalog_snapshot,
        "set_level_snapshot": catalog.set_level_snapshot,
        "flatten_printings": catalog.flatten_printings,
        "dedup_printings": catalog.dedup_printings,
        "vendor_price_spread": catalog.vendor_price_spread,
        "market_release_features": catalog.market_release_features,
        "card_text_features": catalog.card_text_features,
        "status_domain_fills": catalog.status_domain_fills,
        "first_printing_latest_payload": catalog.first_printing_latest_payload,
        "compose_card_text": catalog.compose_card_text,
        "printing_composite_keys": catalog.printing_composite_keys,
        "entity_rollup": catalog.entity_rollup,
        "encode_labels": catalog.encode_labels,
        "family_release_counts": catalog.family_release_counts,
        "family_release_recency": catalog.family_release_recency,
        "stale_families": catalog.stale_families,
        "static_enrichment": catalog.static_enrichment,
        "status_history_build": status.status_history_build,
        "status_appearance_counts": status.status_appearance_counts,
        "status_crosstab": status.status_crosstab,
        "dense_status_grid": status.dense_status_grid,
        "status_change_counts": status.status_change_counts,
        "status_name_coverage": status.status_name_coverage,
        "card_status_features": status.card_status_features,
        "stratified_label_sample": annotation.stratified_label_sample,
        "ranking_sample": annotation.ranking_sample,
        "annotation_requests": annotation.annotation_requests,
        "resolve_attempts": annotation.resolve_attempts,
        "extract_labels": annotation.extract_labels,
        "repair_labels": annotation.repair_labels,
        "invalid_labels": annotation.invalid_labels,
        "label_shares": annotation.label_shares,
        "pivot_runs": annotation.pivot_runs,
        "run_agreement": annotation.run_agreement,
        "label_responses_to_log": annotation.label_responses_to_log,
        "item_breakdowns": annotation.item_breakdowns,
        "chain_requests": annotation.chain_requests,
        "token_profile": annotation.token_profile,
        "estimate_cost": annotation.estimate_cost,
        "collect_decisions": pairwise.collect_decisions,
        "bradley_terry_scores": pairwise.bradley_terry_scores,
        "pair_margins": pairwise.pair_margins,
        "comparison_transitivity": pairwise.comparison_transitivity,
        "generate_pairs": pairwise.generate_pairs,
        "preference_dataset": pairwise.preference_dataset,
        "latest_landed_file": snapshots.latest_landed_file,
        "snapshot_audit": snapshots.snapshot_audit,
        "price_panel_csv_export": snapshots.price_panel_csv_export,
        "snapshot_history_append": snapshots.snapshot_history_append,
        "embed_distinct_texts": ml.embed_distinct_texts,
        "attach_vectors": ml.attach_vectors,
        "reduce_vectors": ml.reduce_vectors,
        "status_model_table": ml.status_model_table,
        "status_classifier": ml.status_classifier,
        "status_classification_report": ml.status_classification_report,
        "status_feature_importance": ml.status_feature_importance,
        "decile_volatility_box_stats": prices.decile_volatility_box_stats,
        "name_repair_audit": prices.name_repair_audit,
        "family_staleness_histogram": catalog.family_staleness_histogram,
        "pair_judge_requests": pairwise.pair_judge_requests,
        "pull_file_overlaps": snapshots.pull_file_overlaps,
        "catalog_payload_ingest": landed.catalog_payload_ingest,
        "status_history_from_payloads": landed.status_history_from_payloads,
        "label_log_update": annotation.label_log_update,
        "pull_calendar": timelines.pull_calendar,
        "card_versions": timelines.card_versions,
        "status_as_of_pull": timelines.status_as_of_pull,
        "set_profile": profiles.set_profile,
        "family_key_terms": profiles.family_key_terms,
        "status_card_links": profiles.status_card_links,
        "card_mention_network": mentions.card_mention_network,
        "status_change_price_effect": events.status_change_price_effect,
        "price_forecast": forecasts.price_forecast,
        "card_topics": topics.card_topics,
        "price_files_ingest": snapshots.price_files_of,
    }
