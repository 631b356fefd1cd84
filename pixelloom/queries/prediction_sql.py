"""DuckDB SQL for the prediction queries."""

from pixelloom.queries.shared_sql import (
    ACTUAL_NAME,
    VALID_FEED_IMAGES,
    IMAGE_MODELS,
    PREDICTED_NAME,
    REPORT_LINE,
    RESOLVED_RUNS,
    SCORED_RUNS,
    USABLE_IMAGES,
    USABLE_TEST,
    checksum,
    forward_pass,
    latest,
    score_pixels,
    score_saved,
)

_REPORT = f"""pos, {PREDICTED_NAME} AS predicted_name, confidence, {ACTUAL_NAME} AS actual_name,
       {REPORT_LINE} AS line"""

_FIRST_MAIN_IMAGE = """
    SELECT pos, label, 'current' AS model_file, features AS x
    FROM saved_examples WHERE data_path = 'runs/main' ORDER BY pos LIMIT 1"""

PREDICT_JOB = f"{forward_pass(_FIRST_MAIN_IMAGE)} SELECT {_REPORT} FROM scored"

PREDICT_ALL_SAVED = f"{score_saved()} SELECT data_path, {_REPORT} FROM scored"

FORMAT_PREDICTION = (
    f"{score_pixels(USABLE_TEST)} SELECT pos, {REPORT_LINE} AS line FROM scored"
)

READ_REPORT = (
    f"SELECT line, count(*) AS n_lines FROM ({PREDICT_ALL_SAVED}) GROUP BY line"
)

SCORE = f"{score_saved()} SELECT data_path, pos, prediction, confidence FROM scored"

SCORE_IMAGES = f"""{score_pixels(USABLE_IMAGES)}
SELECT split, pos, prediction, {PREDICTED_NAME} AS predicted_name, confidence,
       {ACTUAL_NAME} AS actual_name,
       CASE WHEN label BETWEEN 0 AND 9 THEN prediction = label END AS is_correct
FROM scored
"""

_USABLE_VECTORS = """
    SELECT vec_id, 0 AS label, 'vectors' AS model_file, embedding::DOUBLE[] AS x FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64"""

SCORE_VECTORS = f"""{forward_pass(_USABLE_VECTORS)}
SELECT vec_id, prediction IS NOT NULL AS usable, prediction, confidence
FROM embeddings LEFT JOIN scored USING (vec_id)
"""

CLASS_PROBABILITIES = f"""{score_saved()}
SELECT data_path, pos, c.label AS class_index, class_name, logits[c.label + 1] AS logit,
       probability[c.label + 1] AS probability, c.label = prediction AS is_prediction
FROM scored, class_names c
"""

DENSE_LAYER = """
SELECT data_path, pos, unit, bias + list_dot_product(weights, features) AS pre_activation,
       greatest(pre_activation, 0) AS activated
FROM saved_examples, model_weights
WHERE model_file = 'current' AND layer = 1
"""

_ENSEMBLE = "(SELECT unnest(['current', 'candidate', 'deep']) AS model_file)"

ENSEMBLE_PREDICTIONS = f"""{score_saved(_ENSEMBLE)}
SELECT data_path, pos, label, k::INT AS prediction, 100 * avg(probability[k + 1]) AS confidence,
       count(*) FILTER (scored.prediction = k)::INT AS n_agreeing
FROM scored, range(10) AS classes(k)
GROUP BY data_path, pos, label, k
QUALIFY row_number() OVER (PARTITION BY data_path, pos ORDER BY avg(probability[k + 1]) DESC, k) = 1
"""

_MERGED_IMAGES = f"""(
    SELECT split, pos, 0 AS label, message_id, coalesce(i.pixels, e.pixels) AS pixels
    FROM {USABLE_IMAGES} e FULL JOIN {latest(VALID_FEED_IMAGES)} i USING (split, pos)
)"""

REFRESH_PREDICTIONS = f"""{score_pixels(_MERGED_IMAGES)}
SELECT split, pos, prediction, confidence, message_id FROM scored
"""

BACKFILL_PREDICTIONS = f"""{score_saved(IMAGE_MODELS)}
SELECT model_file, data_path, count(*) AS n_examples,
       count(*) FILTER (prediction = label) AS n_correct, avg(confidence) AS mean_confidence
FROM scored
GROUP BY model_file, data_path
"""

PREDICT_REQUESTS = f"""{SCORED_RUNS}
SELECT run_id, r.status, scored.pos, prediction, confidence, {REPORT_LINE} AS line
FROM {RESOLVED_RUNS} r LEFT JOIN scored USING (run_id)
"""

EXAMPLE_AT = f"""
SELECT run_id, data_path, image_index, pos, label, {checksum("features", "DOUBLE")} AS weighted_sum
FROM {RESOLVED_RUNS} WHERE pos IS NOT NULL
"""

EXPERIMENT_RESULTS = f"""{SCORED_RUNS}
SELECT r.experiment, count(*) AS n_runs, count(prediction) AS n_answered,
       count(*) FILTER (prediction = scored.label) AS n_correct, avg(confidence) AS mean_confidence
FROM {RESOLVED_RUNS} r LEFT JOIN scored USING (run_id)
GROUP BY r.experiment
"""

FREQUENT_REQUESTS = """
SELECT data_path, model_file, image_number, count(*) AS approx_runs,
       sum(count(*)) OVER ()::BIGINT AS n_total
FROM (SELECT DISTINCT * FROM run_requests)
WHERE data_path IS NOT NULL AND model_file IS NOT NULL AND image_number IS NOT NULL
GROUP BY data_path, model_file, image_number
QUALIFY 100 * approx_runs >= n_total
"""
