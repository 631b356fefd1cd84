"""DuckDB SQL equivalents of the evaluation queries, excluding the approximate ones."""

from pixelloom.queries.shared_sql import (
    ACTUAL_NAME,
    IMAGE_MODELS,
    PREDICTED_NAME,
    SCALED,
    USABLE,
    USABLE_TEST,
    USABLE_TRAIN,
    score_pixels,
    score_saved,
)

_COUNTS = "count(*) AS n_examples, count(*) FILTER (prediction = label) AS n_correct"
_METRICS = f"{_COUNTS}, n_correct / n_examples AS accuracy, avg(loss) AS loss"

EVALUATE_MODEL = (
    f"{score_pixels(USABLE)} SELECT split, {_METRICS} FROM scored GROUP BY split"
)

EVALUATE = (
    f"{score_saved()} SELECT data_path, {_METRICS} FROM scored GROUP BY data_path"
)

CROSS_ENTROPY = f"{score_pixels(USABLE)} SELECT split, pos, label, loss FROM scored"

ACCURACY = f"""{score_pixels(USABLE, IMAGE_MODELS)}
SELECT model_file, split, avg((prediction = label)::INT) AS accuracy FROM scored GROUP BY ALL
"""

SOFTMAX = f"""{score_saved()}
SELECT data_path, k::INT AS class_index, sum(probability[k + 1]) AS n_expected,
       count(*) FILTER (label = k) AS n_actual
FROM scored, range(10) AS classes(k)
GROUP BY data_path, k
"""

ARGMAX = f"""{score_saved(IMAGE_MODELS)}
SELECT model_file, prediction, count(*) AS n_images FROM scored GROUP BY ALL
"""

CONFIDENCE = f"""{score_saved(IMAGE_MODELS)}
SELECT model_file, min(confidence) AS min_confidence, avg(confidence) AS mean_confidence,
       max(confidence) AS max_confidence
FROM scored
GROUP BY model_file
"""

COMPARE_MODELS = f"""{score_pixels(USABLE_TEST, IMAGE_MODELS)}
SELECT model_file,
       (SELECT sum(len(weights) + 1)::BIGINT FROM model_weights w
        WHERE w.model_file = scored.model_file) AS n_parameters,
       {_METRICS}, rank() OVER (ORDER BY n_correct DESC)::INT AS place
FROM scored
GROUP BY model_file
"""

_COMPARED_MODELS = "(SELECT unnest(['current', 'candidate']) AS model_file)"

MODEL_DISAGREEMENTS = f"""{score_pixels(USABLE, _COMPARED_MODELS)}
SELECT split, pos, label, a.prediction AS current_prediction, b.prediction AS candidate_prediction,
       CASE label WHEN b.prediction THEN 'fixed' WHEN a.prediction THEN 'broken'
                  ELSE 'both_wrong' END AS outcome
FROM scored a JOIN scored b USING (split, pos, label)
WHERE a.model_file = 'current' AND b.model_file = 'candidate' AND a.prediction <> b.prediction
"""

CONFUSION_MATRIX = f"""{score_pixels(USABLE_TEST)}
SELECT a.label, p.label AS prediction, a.class_name AS actual_name, p.class_name AS predicted_name,
       count(pos) AS n_examples,
       n_examples / nullif(sum(n_examples) OVER (PARTITION BY a.label), 0) AS share_of_label
FROM class_names a JOIN class_names p ON true
LEFT JOIN scored s ON s.label = a.label AND s.prediction = p.label
GROUP BY a.label, p.label, a.class_name, p.class_name
"""

CLASS_METRICS = f"""{score_pixels(USABLE_TEST)}
SELECT c.label, class_name, count(*) FILTER (s.label = c.label) AS n_actual,
       count(*) FILTER (prediction = c.label) AS n_predicted,
       count(*) FILTER (prediction = s.label) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS class_precision,
       n_correct / nullif(n_actual, 0) AS class_recall,
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1,
       avg(loss) FILTER (s.label = c.label) AS mean_loss
FROM class_names c LEFT JOIN scored s ON c.label IN (s.label, s.prediction)
GROUP BY c.label, class_name
"""

TOP_K_ACCURACY = f"""{score_pixels(USABLE)},
guesses AS (
    SELECT split, label, guess,
           row_number() OVER (PARTITION BY id ORDER BY logits[guess + 1] DESC, guess)::INT AS k
    FROM scored, range(10) AS classes(guess)
)
SELECT split, k, count(*) AS n_examples,
       sum(count(*) FILTER (guess = label)) OVER (PARTITION BY split ORDER BY k)::BIGINT AS n_hits,
       n_hits / n_examples AS accuracy
FROM guesses
GROUP BY split, k
"""

CONFIDENCE_CALIBRATION = f"""{score_pixels(USABLE_TEST)}
SELECT *, sum(n_examples * abs(mean_confidence - percent_correct)) OVER ()
              / sum(n_examples) OVER () AS calibration_error
FROM (
    SELECT greatest(10, least(90, floor(confidence / 10) * 10))::INT AS bin_start, {_COUNTS},
           avg(confidence) AS mean_confidence, 100 * n_correct / n_examples AS percent_correct
    FROM scored GROUP BY bin_start
)
"""

CONFIDENCE_THRESHOLDS = f"""{score_pixels(USABLE_TEST)}
SELECT threshold::INT AS threshold, count(pos) AS n_accepted,
       count(*) FILTER (prediction = label) AS n_correct,
       n_accepted / nullif((SELECT count(*) FROM scored), 0) AS coverage,
       n_correct / nullif(n_accepted, 0) AS accuracy
FROM range(100) AS cutoffs(threshold) LEFT JOIN scored ON confidence >= threshold
GROUP BY threshold
"""

CONFIDENT_MISTAKES = f"""{score_pixels(USABLE_TEST)}
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(confidence, 6) DESC, pos)::INT AS place,
       pos, {ACTUAL_NAME} AS actual_name, {PREDICTED_NAME} AS predicted_name, confidence
FROM scored
WHERE prediction <> label
QUALIFY place <= 25
"""

CLASS_ROC_AUC = f"""{score_pixels(USABLE_TEST)},
scores AS (
    SELECT k, label = k AS positive, round(probability[k + 1], 6) AS score
    FROM scored, range(10) AS classes(k)
)
SELECT c.k::INT AS class_index,
       (SELECT count(*) FROM scores WHERE k = c.k AND positive) AS n_positive,
       (SELECT count(*) FROM scores WHERE k = c.k AND NOT positive) AS n_negative,
       (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM scores p JOIN scores n USING (k)
        WHERE k = c.k AND p.positive AND NOT n.positive) AS auc
FROM range(10) AS c(k)
"""

ACCURACY_BY_SOURCE = f"""{score_pixels(USABLE)}
SELECT source_id, {_COUNTS}, n_correct / n_examples AS accuracy,
       avg(confidence) AS mean_confidence,
       (SELECT w.label FROM scored w
        WHERE w.source_id IS NOT DISTINCT FROM s.source_id AND w.prediction <> w.label
        GROUP BY w.label ORDER BY count(*) DESC, w.label LIMIT 1) AS worst_label
FROM scored s
GROUP BY source_id
"""

HIDDEN_UNIT_ACTIVITY = f"""{score_pixels(USABLE_TRAIN, IMAGE_MODELS)}
SELECT model_file, layer, unit::INT AS unit, count(*) FILTER (output > 0) AS n_active,
       avg(output) AS mean_output, max(output) AS max_output, n_active = 0 AS is_dead
FROM (
    SELECT model_file, layer, unnest(range(len(x))) AS unit, unnest(x) AS output
    FROM signals SEMI JOIN (FROM model_weights WHERE activation = 'relu') USING (model_file, layer)
)
GROUP BY model_file, layer, unit
"""

LOSS_GRADIENT = f"""{score_pixels(USABLE_TRAIN)},
output_errors AS (
    SELECT id, 2 AS layer, unit, probability[unit + 1] - (label = unit)::INT AS error
    FROM scored, range(10) AS classes(unit)
),
connections AS (
    SELECT unit, unnest(range(len(weights))) AS source, unnest(weights) AS weight
    FROM model_weights WHERE model_file = 'current' AND layer = 2
),
layer_inputs AS (
    SELECT id, layer + 1 AS layer, unnest(range(-1, len(x))) AS input_index,
           unnest(list_prepend(1, x)) AS input
    FROM signals WHERE layer < 2
),
hidden_errors AS (
    SELECT e.id, 1 AS layer, source AS unit, sum(error * weight * (input > 0)::INT) AS error
    FROM output_errors e JOIN connections USING (unit)
    JOIN layer_inputs i ON i.id = e.id AND i.layer = 2 AND i.input_index = source
    GROUP BY e.id, source
),
errors AS (
    SELECT layer, unit, list(error ORDER BY id) AS by_example
    FROM (FROM output_errors UNION ALL FROM hidden_errors) GROUP BY layer, unit
)
SELECT layer, unit::INT AS unit, input_index::INT AS input_index,
       list_dot_product(e.by_example, i.by_example) / len(e.by_example) AS gradient
FROM errors e JOIN (
    SELECT layer, input_index, list(input ORDER BY id) AS by_example
    FROM layer_inputs GROUP BY layer, input_index
) i USING (layer)
"""

NEAREST_MEAN_BASELINE = f"""
WITH means AS (
    SELECT label, list(mean ORDER BY i) AS center
    FROM (
        SELECT label, i, avg(pixel) / 255 AS mean
        FROM (SELECT label, unnest(range(784)) AS i, unnest(pixels) AS pixel FROM {USABLE_TRAIN})
        GROUP BY label, i
    )
    GROUP BY label
)
SELECT pos, e.label, m.label AS prediction, list_distance({SCALED}, center) AS distance
FROM {USABLE_TEST} e, means m
QUALIFY row_number() OVER (PARTITION BY pos ORDER BY distance, m.label) = 1
"""
