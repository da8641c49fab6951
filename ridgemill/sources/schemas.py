"""Declared schemas of the stored tables. A new record type needs only an entry here."""

SCHEMAS = {
    "delivery_archives": "archive_name string, expected_sha512 string, archive_bytes binary",
    "manifest_lines": "manifest_path string, line_no bigint, line_text string",
    "scan_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "images": """
        image_id string, gender string, pattern_class string, history string, png binary,
        loaded_at timestamp_ntz""",
    "templates": """
        template_id string, image_id string, brw binary, dm string, hcm string, lcm string,
        lfm string, min_text string, qm string, xyt string, extracted_at timestamp_ntz""",
    "group_members": """
        member_id string, template_id string, group_name string,
        template_copy struct<
            template_id: string, xyt: string,
            image: struct<image_id: string, gender: string, pattern_class: string, history: string>
        >,
        added_at timestamp_ntz""",
    "scores": """
        probe_template_id string, gallery_template_id string, probe_id string, gallery_id string,
        score int""",
    "image_puts": """
        put_id bigint, image_id string, put_at timestamp_ntz,
        cells array<struct<qualifier: string, cell_value: binary>>""",
    "score_history": """
        score_id string, run_id bigint, probe_id string, gallery_id string, score int,
        scored_at timestamp_ntz""",
    "score_cells": """
        row_key binary, probe_cell binary, gallery_cell binary, score_cell binary,
        written_at timestamp_ntz""",
    "verify_requests": """
        request_id bigint, station_id bigint, requested_at timestamp_ntz,
        probe_template_id string, claimed_template_id string""",
    "finger_labels": "image_id string, finger_id bigint, subject_id bigint",
    "match_runs": "run_id bigint, started_at timestamp_ntz, probe_name string, gallery_name string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "binned_gallery": "template_id string, image_id string, xyt string, bin_no int",
    "attempts": """
        request_id bigint, claimed_template_id string, probe_template_id string,
        requested_at timestamp_ntz, day date""",
}

# Partition columns by table, to allow partition pruning by group, bin or day.
PARTITIONING = {
    "group_members": ["group_name"],
    "binned_gallery": ["bin_no"],
    "attempts": ["day"],
}
