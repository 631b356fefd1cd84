"""DuckDB SQL for the loading queries, except those that require gzip decompression."""

from pixelloom.queries.shared_sql import (
    DISTINCT_EXAMPLES,
    VALID_FEED_IMAGES,
    VALID_FEED_LABELS,
    SCALED,
    USABLE_TEST,
    checksum,
    class_name,
    latest,
    utc,
)

VALIDATE_EXAMPLES = """
SELECT split, pos, source_id,
       CASE WHEN pixels IS NULL THEN 'no_image'
            WHEN shape IS DISTINCT FROM [28, 28] THEN 'bad_shape'
            WHEN len(pixels) <> 784 THEN 'bad_length'
            WHEN list_count(pixels) < 784 THEN 'null_pixel'
            WHEN list_min(pixels) < 0 OR list_max(pixels) > 255 THEN 'bad_pixel'
            WHEN label IS NULL THEN 'no_label'
            WHEN label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            ELSE 'ok' END AS status,
       count(*) AS n_copies
FROM examples
GROUP BY ALL
"""

SAVE_TEST_DATA = f"""
SELECT pos, label, len(x)::INT AS n_features, list_min(x) AS min_feature,
       list_max(x) AS max_feature, {checksum("x", "DOUBLE")} AS weighted_sum
FROM (SELECT *, {SCALED} AS x FROM {USABLE_TEST})
"""

SAVE_AND_LOAD_MODELS = f"""
SELECT model_file, layer, unit, activation, len(weights)::INT AS n_weights, bias,
       {checksum("weights", "DOUBLE")} AS weighted_sum
FROM model_weights
"""

SEPARATE_LABELS = f"""
SELECT 'images' AS kind, split, pos, len(pixels)::INT AS n_pixels, NULL::INT AS label
FROM {DISTINCT_EXAMPLES} WHERE pixels IS NOT NULL
UNION ALL
SELECT 'labels', split, pos, NULL, label FROM {DISTINCT_EXAMPLES} WHERE label IS NOT NULL
"""

ATTACH_LABELS = f"""
SELECT split, pos,
       CASE WHEN l.message_id IS NULL THEN 'no_label'
            WHEN i.message_id IS NULL THEN 'no_image'
            ELSE 'paired' END AS status,
       i.message_id AS image_message_id,
       CASE WHEN pixels IS NOT NULL THEN {checksum("pixels")} END AS weighted_sum,
       l.message_id AS label_message_id, l.label, {class_name("l.label")} AS class_name
FROM {latest(VALID_FEED_IMAGES)} i FULL JOIN {latest(VALID_FEED_LABELS)} l USING (split, pos)
"""

UPSERT_EXAMPLES = f"""
SELECT split, pos, coalesce(l.label, e.label) AS label,
       if(i.message_id IS NULL, e.source_id, i.source_id) AS source_id,
       {checksum("coalesce(i.pixels, e.pixels)")} AS weighted_sum,
       CASE WHEN i.message_id IS NULL THEN 'kept'
            WHEN e.pos IS NULL THEN 'inserted'
            ELSE 'replaced' END AS image_change
FROM {DISTINCT_EXAMPLES} e
FULL JOIN {latest(VALID_FEED_IMAGES)} i USING (split, pos)
LEFT JOIN {latest(VALID_FEED_LABELS)} l USING (split, pos)
"""

APPLY_LABEL_CORRECTIONS = f"""
SELECT split, pos, e.label AS old_label, l.label AS new_label,
       {class_name("e.label")} AS old_name, {class_name("l.label")} AS new_name,
       message_id, {utc("sent_at")} AS sent_at
FROM {DISTINCT_EXAMPLES} e JOIN {latest(VALID_FEED_LABELS)} l USING (split, pos)
WHERE e.label IS DISTINCT FROM l.label
"""
