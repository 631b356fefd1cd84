"""DuckDB SQL equivalents of the exploration queries."""

from pixelloom.queries.shared_sql import (
    DISTINCT_EXAMPLES,
    VALID_FEED_IMAGES,
    SCALED,
    USABLE_IMAGES,
    USABLE_TRAIN,
    checksum,
    utc,
)

_SIZED = f"""(
    SELECT *, CASE WHEN len(shape) > 0 AND list_count(shape) = len(shape)
                   THEN array_to_string(shape, 'x') END AS size
    FROM {DISTINCT_EXAMPLES}
)"""

EXPLORE_DATASET = f"""
SELECT split, count(*) AS n_examples, count(pixels) AS n_images, count(label) AS n_labels,
       count(DISTINCT label) AS n_distinct_labels,
       count(label) - count(class_name) AS n_unknown_labels,
       (SELECT size FROM {_SIZED} s WHERE s.split = e.split AND size IS NOT NULL
        GROUP BY size ORDER BY count(*) DESC, size LIMIT 1) AS image_size,
       min(list_min(pixels))::INT AS min_pixel, max(list_max(pixels))::INT AS max_pixel,
       min_pixel / 255 AS min_scaled, max_pixel / 255 AS max_scaled
FROM {DISTINCT_EXAMPLES} e LEFT JOIN class_names USING (label)
GROUP BY split
"""

COUNT_IMAGES = (
    f"SELECT split, count(pixels) AS n_images FROM {DISTINCT_EXAMPLES} GROUP BY split"
)

COUNT_LABELS = (
    f"SELECT split, count(label) AS n_labels FROM {DISTINCT_EXAMPLES} GROUP BY split"
)

SELECT_SPLIT = (
    f"SELECT pos, label, source_id FROM {DISTINCT_EXAMPLES} WHERE split = 'test'"
)

DECODE_LABELS = f"""
SELECT split, pos, label, class_name FROM {DISTINCT_EXAMPLES} LEFT JOIN class_names USING (label)
"""

SCALE_PIXELS = f"""
SELECT split, pos, len(x)::INT AS n_features, list_min(x) AS min_feature, list_max(x) AS max_feature
FROM (SELECT *, {SCALED} AS x FROM {USABLE_IMAGES})
"""

IMAGE_SHAPES = f"""
SELECT split, coalesce(size, 'unknown') AS image_size, count(*) AS n_examples,
       count(*) FILTER (size IS NOT NULL AND len(pixels) = list_product(shape)) AS n_complete
FROM {_SIZED}
GROUP BY split, size
"""

DISTINCT_LABELS = f"""
SELECT label, row_number() OVER (ORDER BY label)::INT AS place, class_name, n_examples,
       n_examples / sum(n_examples) OVER () AS share
FROM (
    SELECT label, count(*) AS n_examples FROM {DISTINCT_EXAMPLES}
    WHERE split = 'train' AND label IS NOT NULL GROUP BY label
) LEFT JOIN class_names USING (label)
"""

ZIP_CLASS_NAMES = f"""
SELECT c.label AS class_index, class_name, pos, e.label AS example_label
FROM (
    SELECT *, row_number() OVER (ORDER BY pos) - 1 AS place
    FROM {DISTINCT_EXAMPLES} WHERE split = 'train'
) e JOIN class_names c ON c.label = e.place
"""

PIXEL_RANGE = f"""
SELECT split, pos, list_min(pixels)::INT AS min_pixel, list_max(pixels)::INT AS max_pixel,
       min_pixel / 255 AS min_scaled, max_pixel / 255 AS max_scaled,
       min_pixel >= 0 AND max_pixel <= 255 AS in_range
FROM {DISTINCT_EXAMPLES}
"""

PREVIEW_EXAMPLES = f"""
SELECT pos, (i // 28)::INT AS pixel_row, (i % 28)::INT AS pixel_col,
       (place // 5)::INT AS grid_row, (place % 5)::INT AS grid_col, class_name,
       pixels[i + 1] / 255 AS intensity
FROM (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS place FROM {USABLE_TRAIN})
JOIN class_names USING (label), range(784) AS places(i)
WHERE place < 25
"""

CLASS_MEAN_IMAGES = f"""
SELECT label, (i // 28)::INT AS pixel_row, (i % 28)::INT AS pixel_col, count(*) AS n_examples,
       avg(pixel / 255) AS mean_intensity, stddev_pop(pixel / 255) AS std_intensity
FROM (SELECT label, unnest(range(784)) AS i, unnest(pixels) AS pixel FROM {USABLE_TRAIN})
GROUP BY label, i
"""

PIXEL_HISTOGRAM = f"""
SELECT split, pixel::INT AS pixel, count(*) AS n_pixels,
       sum(count(*)) OVER (PARTITION BY split ORDER BY pixel)
           / sum(count(*)) OVER (PARTITION BY split) AS cumulative_share
FROM (SELECT split, unnest(pixels) AS pixel FROM {DISTINCT_EXAMPLES})
WHERE pixel IS NOT NULL
GROUP BY split, pixel
"""

FLATTEN_IMAGE = f"""
SELECT message_id, split, pos, {checksum("pixels")} AS weighted_sum FROM {VALID_FEED_IMAGES}
"""

FLATTEN_IMAGES = """
SELECT message_id,
       CASE WHEN coalesce(len(image), 0) = 0 THEN 'missing'
            WHEN len(list_filter(image, lambda r: len(r) > 0 AND len(r) = len(image[1])))
                 < len(image) THEN 'ragged'
            WHEN list_count(flatten(image)) < len(flatten(image)) THEN 'null_pixel'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN len(image)::INT END AS height,
       CASE WHEN status = 'ok' THEN len(image[1])::INT END AS width,
       CASE WHEN status = 'ok' THEN array_to_string(flatten(image), ',') END AS flat_pixels
FROM (SELECT DISTINCT * FROM image_feed)
"""

PIXEL_CELLS = """
SELECT message_id, pixel_row::INT AS pixel_row, pixel_col::INT AS pixel_col, pixel::INT AS pixel
FROM (
    SELECT message_id, pixel_row, unnest(range(len(line))) AS pixel_col, unnest(line) AS pixel
    FROM (
        SELECT message_id, unnest(range(len(image))) AS pixel_row, unnest(image) AS line
        FROM (SELECT DISTINCT * FROM image_feed)
    )
)
WHERE pixel IS NOT NULL
"""

INPUT_DRIFT = f"""
WITH fed AS (
    SELECT {utc("sent_at")}::DATE AS sent_day, unnest(pixels) AS gray,
           generate_subscripts(pixels, 1) AS place
    FROM {VALID_FEED_IMAGES}
),
train AS (
    SELECT unnest(pixels) AS gray, generate_subscripts(pixels, 1) AS place FROM {USABLE_TRAIN}
),
days AS (
    SELECT sent_day, count(*) AS n_fed, (SELECT count(*) FROM train) AS n_train
    FROM fed GROUP BY sent_day
),
overlap AS (
    SELECT sent_day, sum(least(f.n / n_fed, t.n / n_train)) AS shared
    FROM (SELECT sent_day, gray, count(*) AS n FROM fed GROUP BY ALL) f
    JOIN (SELECT gray, count(*) AS n FROM train GROUP BY ALL) t USING (gray)
    JOIN days USING (sent_day)
    GROUP BY sent_day
),
means AS (
    SELECT sent_day, sqrt(sum(pow((f.mean - t.mean) / 255, 2))) AS distance
    FROM (SELECT sent_day, place, avg(gray) AS mean FROM fed GROUP BY ALL) f
    JOIN (SELECT place, avg(gray) AS mean FROM train GROUP BY ALL) t USING (place)
    GROUP BY sent_day
)
SELECT sent_day, n_fed // 784 AS n_images, n_train // 784 AS n_baseline,
       if(n_train > 0, 1 - coalesce(shared, 0), NULL) AS gray_distance,
       distance AS mean_image_distance
FROM days LEFT JOIN overlap USING (sent_day) LEFT JOIN means USING (sent_day)
"""
