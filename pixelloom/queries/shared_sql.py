"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def is_valid_image(pixels: str) -> str:
    """Build a predicate that checks a flattened image has 784 non-null values from 0 to 255."""
    return (
        f"len({pixels}) = 784 AND list_count({pixels}) = 784"
        f" AND list_min({pixels}) >= 0 AND list_max({pixels}) <= 255"
    )


def checksum(values: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that sums the values weighted by their 1-based index."""
    products = f"list_transform({values}, lambda v, i: v::{sql_type} * i)"
    return f"coalesce(list_sum({products}), 0)::{sql_type}"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def latest(messages: str) -> str:
    """Build a subquery that selects the latest message for each example."""
    return f"""(
    SELECT * FROM {messages}
    QUALIFY row_number() OVER (PARTITION BY split, pos ORDER BY sent_at DESC, message_id DESC) = 1
)"""


SCALED = "list_transform(pixels, lambda v: v::DOUBLE / 255)"
DISTINCT_EXAMPLES = "(SELECT DISTINCT * FROM examples)"
USABLE_IMAGES = (
    f"(FROM {DISTINCT_EXAMPLES} WHERE shape = [28, 28] AND {is_valid_image('pixels')})"
)
USABLE = f"(FROM {USABLE_IMAGES} WHERE label BETWEEN 0 AND 9)"
USABLE_TRAIN = f"(FROM {USABLE} WHERE split = 'train')"
USABLE_TEST = f"(FROM {USABLE} WHERE split = 'test')"

IMAGE_MESSAGES = f"""(
    SELECT *, flatten(image) AS pixels,
           len(image) = 28 AND len(list_filter(image, lambda r: len(r) = 28)) = 28
               AND {is_valid_image("flatten(image)")} AS usable
    FROM (SELECT DISTINCT * FROM image_feed)
)"""
VALID_FEED_IMAGES = f"(FROM {IMAGE_MESSAGES} WHERE usable)"
VALID_FEED_LABELS = "(SELECT DISTINCT * FROM label_feed WHERE label BETWEEN 0 AND 9)"

IMAGE_MODELS = "(SELECT DISTINCT model_file FROM model_weights WHERE layer = 1 AND len(weights) = 784)"


def forward_pass(inputs: str) -> str:
    """Build a WITH clause that scores rows of ``model_file``, ``x`` and ``label`` with their model.

    The ``signals`` CTE holds each layer's output. The ``scored`` CTE holds the rows with
    ``logits``, ``probability``, ``prediction``, ``confidence`` and ``loss`` added.
    """
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({inputs})),
signals(id, model_file, layer, x) AS (
    SELECT id, model_file, 0, x FROM inputs
    UNION ALL
    SELECT id, model_file, layer,
           list(CASE WHEN activation = 'relu' THEN greatest(z, 0) ELSE z END ORDER BY unit)
    FROM (
        SELECT s.id, s.model_file, w.layer, w.unit, w.activation,
               w.bias + list_dot_product(w.weights, s.x) AS z
        FROM signals s
        JOIN model_weights w ON w.model_file = s.model_file AND w.layer = s.layer + 1
    )
    GROUP BY id, model_file, layer
),
outputs AS (
    SELECT id, logits, list_transform(logits, lambda z: exp(z - list_max(logits))) AS odds
    FROM (SELECT id, arg_max(x, layer) AS logits FROM signals GROUP BY id)
),
scored AS MATERIALIZED (
    SELECT inputs.* EXCLUDE (x), logits,
           list_transform(odds, lambda o: o / list_sum(odds)) AS probability,
           (list_position(logits, list_max(logits)) - 1)::INT AS prediction,
           100 / list_sum(odds) AS confidence,
           ln(list_sum(odds)) + (list_max(logits) - logits[label + 1]) AS loss
    FROM inputs JOIN outputs USING (id)
)"""


def score_pixels(
    relation: str, models: str = "(SELECT 'current' AS model_file)"
) -> str:
    """Build a ``forward_pass`` that scales raw pixels and scores them with each given model."""
    return forward_pass(
        f"SELECT * EXCLUDE (pixels), {SCALED} AS x FROM {relation}, {models}"
    )


def score_saved(models: str = "(SELECT 'current' AS model_file)") -> str:
    return forward_pass(
        f"SELECT * RENAME (features AS x) FROM saved_examples, {models}"
    )


def class_name(label: str) -> str:
    return f"(SELECT class_name FROM class_names c WHERE c.label = {label})"


PREDICTED_NAME = class_name("scored.prediction")
ACTUAL_NAME = class_name("scored.label")
REPORT_LINE = f"""printf(' Prediction: %s | Confidence: %2d%% | Actual: %s',
    {PREDICTED_NAME}, round_even(confidence, 0)::INT, {ACTUAL_NAME})"""

# Left join each run to the saved example it references.
RESOLVED_RUNS = rf"""(
    WITH runs AS (
        SELECT DISTINCT *, regexp_extract(
            image_number, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS digits
        FROM run_requests
    ),
    sized AS (
        SELECT *, try_cast(digits AS HUGEINT) AS number
        FROM runs LEFT JOIN (SELECT data_path, count(*) AS n FROM saved_examples GROUP BY ALL)
        USING (data_path)
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY data_path ORDER BY pos) - 1 AS image_index
        FROM saved_examples
    )
    SELECT r.run_id, r.experiment, r.data_path, r.model_file, s.image_index, s.pos, s.label,
           s.features,
           CASE WHEN r.model_file IS NULL OR r.model_file NOT IN {IMAGE_MODELS} THEN 'no_model'
                WHEN n IS NULL THEN 'no_data'
                WHEN coalesce(digits, '') = '' THEN 'bad_number'
                WHEN s.pos IS NULL THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM sized r LEFT JOIN numbered s
    ON s.data_path = r.data_path AND s.image_index = if(number < 0, number + n, number)
)"""
SCORED_RUNS = forward_pass(
    f"SELECT * RENAME (features AS x) FROM {RESOLVED_RUNS} WHERE status = 'ok'"
)
