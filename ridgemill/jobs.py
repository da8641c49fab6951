"""Registry of the jobs exposed by the CLI, grouped by topic."""

from ridgemill.plans import (
    audits,
    cells,
    evaluation,
    extraction,
    graphs,
    groups,
    intake,
    learning,
    matching,
    records,
    reports,
    scores,
    search,
    templates,
    upkeep,
    upserts,
    workflow,
)
from ridgemill.streaming import images, monitoring, verification

# Jobs that only require the input table directory.
INPUT_TABLE_TOPICS = {
    "whole analysis": (
        workflow.run_all_stages,
        workflow.run_custom_stages,
        workflow.resume_stopped_run,
        workflow.draw_match_report,
    ),
    "intake": (
        intake.unpack_archives,
        intake.load_images,
        intake.load_archives,
        intake.load_late_files,
        intake.load_rejects,
        intake.manifest_integrity,
        intake.unlisted_files,
        intake.sidecar_validation,
    ),
    "extraction": (
        extraction.picture_audit,
        extraction.extract_templates,
        extraction.extract_full_templates,
        extraction.extract_missing_templates,
        extraction.image_block_maps,
    ),
    "templates": (
        templates.parse_minutiae,
        templates.render_clean_templates,
        templates.minutia_edges,
        templates.edge_feature_index,
        templates.template_quality,
        templates.singular_points,
        templates.minutia_density_by_class,
        templates.mosaic_finger_templates,
    ),
    "groups": (
        groups.draw_groups,
        groups.draw_exact_groups,
        groups.draw_balanced_gallery,
        groups.append_mated_groups,
        groups.group_overlap,
        groups.plan_pair_counts,
    ),
    "matching": (
        matching.match_probe_gallery,
        matching.match_linked_edges,
        matching.match_edge_tables,
        matching.match_within_class,
        matching.match_custom_scorer,
        matching.match_new_members,
        matching.match_dense_vectors,
    ),
    "search": (
        search.verify_pairs,
        search.align_pairs,
        search.identify_probes,
        search.store_binned_gallery,
        search.identify_in_bins,
        search.cascade_identify,
        search.match_blocked,
        search.identify_approximate,
        search.find_duplicate_enrolments,
    ),
    "stored scores": (
        cells.report_top_scores,
        cells.publish_match_cells,
        cells.decode_score_cells,
        cells.encode_score_cells,
        cells.merge_latest_scores,
        scores.candidate_lists,
        scores.normalize_scores,
        scores.mutual_best_matches,
        scores.run_score_drift,
        scores.fuse_subject_scores,
        scores.score_quantiles_approximate,
        scores.comparison_coverage_approximate,
        graphs.identity_clusters,
        graphs.propagate_finger_labels,
        graphs.assign_one_to_one,
    ),
    "evaluation": (
        evaluation.error_rate_curve,
        evaluation.operating_thresholds,
        evaluation.compare_scorers,
        evaluation.evaluate_extraction,
        evaluation.rank_accuracy_curve,
        evaluation.open_set_error_curve,
        evaluation.error_rates_by_cohort,
        evaluation.error_rate_uncertainty,
        evaluation.false_match_hubs,
        evaluation.label_conflicts,
        evaluation.class_filter_tradeoff,
        evaluation.quality_reject_curve,
    ),
    "table upkeep": (
        audits.inspect_image_table,
        audits.stage_counts,
        audits.reference_audit,
        audits.duplicate_scans,
        upserts.upsert_image_cells,
        upserts.upsert_image_rows,
        upserts.write_put_chunks,
        upkeep.refresh_after_rescans,
        upkeep.purge_expired_images,
        upkeep.replace_score_table,
        records.rekey_retried_templates,
        records.flatten_group_records,
        records.nest_score_records,
        records.pack_template_records,
    ),
    "learning": (
        learning.learn_pattern_class,
        learning.fill_pattern_classes,
        learning.learn_score_calibration,
        learning.learn_pair_verifier,
        learning.learn_template_quality,
        learning.learn_gallery_bins,
    ),
    "streams": (
        images.stream_load_images,
        images.stream_extract_templates,
        images.stream_image_upserts,
        verification.stream_verify_requests,
        verification.stream_attempt_sessions,
        monitoring.stream_watchlist_hits,
        monitoring.stream_best_candidates,
        monitoring.stream_score_windows,
    ),
}

TOPICS = INPUT_TABLE_TOPICS | {
    "deliveries in folders": (intake.load_folder, intake.catalog_folder),
    "written tables": (
        reports.report_matches,
        reports.query_tables,
        reports.record_match_run,
    ),
}

JOBS = {job.__name__: job for topic in TOPICS.values() for job in topic}
