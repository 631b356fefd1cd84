"""DuckDB SQL that computes the final results of the streaming jobs in a single batch."""

from pixelloom.queries.shared_sql import (
    ACTUAL_NAME,
    VALID_FEED_IMAGES,
    VALID_FEED_LABELS,
    IMAGE_MESSAGES,
    PREDICTED_NAME,
    SCORED_RUNS,
    checksum,
    latest,
    score_pixels,
    utc,
)

_SENT = utc("sent_at")
_ON_TIME = f"{utc('arrived_at')} <= {_SENT} + INTERVAL 48 HOURS"
_UNLABELED_IMAGES = f"(SELECT * EXCLUDE (image), 0 AS label FROM {VALID_FEED_IMAGES})"

STREAM_SCORE_IMAGES = f"""{score_pixels(_UNLABELED_IMAGES)}
SELECT message_id, split, pos, prediction, {PREDICTED_NAME} AS predicted_name, confidence
FROM scored
"""

STREAM_PREDICT_REQUESTS = f"""{SCORED_RUNS}
SELECT run_id, pos, {PREDICTED_NAME} AS predicted_name, confidence, {ACTUAL_NAME} AS actual_name
FROM scored
"""

STREAM_LATEST_LABELS = f"""
SELECT split, pos, label, message_id, {_SENT} AS sent_at, n_messages, n_distinct_labels
FROM {latest(VALID_FEED_LABELS)} JOIN (
    SELECT split, pos, count(*) AS n_messages, count(DISTINCT label)::INT AS n_distinct_labels
    FROM {VALID_FEED_LABELS} GROUP BY split, pos
) USING (split, pos)
"""

STREAM_ATTACH_LABELS = f"""
SELECT i.message_id AS image_message_id, l.message_id AS label_message_id, split, pos, label,
       epoch_us(l.sent_at) - epoch_us(i.sent_at) AS delay_micros,
       {checksum("pixels")} AS weighted_sum
FROM (FROM {VALID_FEED_IMAGES} WHERE {_ON_TIME}) i
JOIN (FROM {VALID_FEED_LABELS} WHERE {_ON_TIME}) l USING (split, pos)
WHERE abs(delay_micros) <= 86400000000
"""

STREAM_OVERDUE_LABELS = f"""
SELECT * FROM (
    SELECT DISTINCT message_id, split, pos, source_id,
           {utc("arrived_at")} + INTERVAL 24 HOURS AS due_at
    FROM image_feed
) i
WHERE NOT EXISTS (
    FROM {VALID_FEED_LABELS} l
    WHERE l.split = i.split AND l.pos = i.pos AND {utc("l.arrived_at")} <= i.due_at
)
"""

STREAM_DATASET_PROFILE = f"""
SELECT split, {_SENT}::DATE AS sent_day, count(*) AS n_messages, count(image) AS n_images,
       count(*) FILTER (usable) AS n_usable, min(list_min(pixels))::INT AS min_pixel,
       max(list_max(pixels))::INT AS max_pixel
FROM {IMAGE_MESSAGES}
GROUP BY split, sent_day
"""

STREAM_PREDICTION_MIX = f"""{score_pixels(_UNLABELED_IMAGES)}
SELECT time_bucket(INTERVAL 6 HOURS, {_SENT}) - back * INTERVAL 6 HOURS AS window_start, prediction,
       count(*) AS n_images, avg(confidence) AS mean_confidence
FROM scored, range(4) AS slides(back)
WHERE {_ON_TIME}
GROUP BY window_start, prediction
"""

STREAM_DAILY_ACCURACY = f"""{score_pixels(latest(_UNLABELED_IMAGES))}
SELECT {utc("scored.sent_at")}::DATE AS sent_day, count(*) AS n_images, count(l.label) AS n_labeled,
       count(*) FILTER (prediction = l.label) AS n_correct,
       n_correct / nullif(n_labeled, 0) AS accuracy
FROM scored LEFT JOIN {latest(VALID_FEED_LABELS)} l USING (split, pos)
GROUP BY sent_day
"""

STREAM_CONFUSION_MATRIX = f"""{score_pixels(latest(_UNLABELED_IMAGES))}
SELECT *, n_examples / nullif(sum(n_examples) OVER (PARTITION BY label), 0) AS share_of_label
FROM (
    SELECT a.label, p.label AS prediction, a.class_name AS actual_name,
           p.class_name AS predicted_name, count(o.label) AS n_examples
    FROM class_names a CROSS JOIN class_names p LEFT JOIN (
        SELECT l.label, prediction FROM scored JOIN {latest(VALID_FEED_LABELS)} l USING (split, pos)
    ) o ON o.label = a.label AND o.prediction = p.label
    GROUP BY a.label, p.label, a.class_name, p.class_name
)
"""
