"""Input table schemas and model input specifications."""

from dataclasses import dataclass

EXAMPLES_SCHEMA = (
    "split STRING, pos BIGINT, shape ARRAY<INT>, pixels ARRAY<SMALLINT>, label INT,"
    " source_id BIGINT"
)
SCALED_EXAMPLES_SCHEMA = (
    "split STRING, pos BIGINT, shape ARRAY<INT>, features ARRAY<DOUBLE>, label INT"
)
SAVED_EXAMPLES_SCHEMA = (
    "data_path STRING, pos BIGINT, features ARRAY<DOUBLE>, label INT"
)
SHARD_FILES_SCHEMA = (
    "file_name STRING, split STRING, shard BIGINT, kind STRING, content BINARY,"
    " arrived_at TIMESTAMP"
)
IMAGE_FEED_SCHEMA = (
    "message_id BIGINT, split STRING, pos BIGINT, image ARRAY<ARRAY<SMALLINT>>, source_id BIGINT,"
    " sent_at TIMESTAMP, arrived_at TIMESTAMP"
)
LABEL_FEED_SCHEMA = (
    "message_id BIGINT, split STRING, pos BIGINT, label INT, sent_at TIMESTAMP,"
    " arrived_at TIMESTAMP"
)
RUN_REQUESTS_SCHEMA = (
    "run_id BIGINT, experiment STRING, data_path STRING, model_file STRING, image_number STRING,"
    " sent_at TIMESTAMP, arrived_at TIMESTAMP"
)
CLASS_NAMES_SCHEMA = "label INT, class_name STRING"
UNITS_SCHEMA = (
    "layer INT, unit INT, activation STRING, weights ARRAY<DOUBLE>, bias DOUBLE"
)
MODEL_WEIGHTS_SCHEMA = f"model_file STRING, {UNITS_SCHEMA}"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

EXAMPLE_KEY = ["split", "pos"]
SAVED_KEY = ["data_path", "pos"]
TRAIN = "train"
TEST = "test"
OK = "ok"
MAX_PIXEL = 255


@dataclass(frozen=True)
class ImageSpec:
    """Expected image dimensions and number of classes for a dataset."""

    height: int = 28
    width: int = 28
    n_classes: int = 10

    @property
    def n_pixels(self) -> int:
        return self.height * self.width


@dataclass(frozen=True)
class ModelInput:
    """A model's input array column and the divisor used to scale its values."""

    column: str
    divisor: float = 1.0


DEFAULT_SPEC = ImageSpec()

# Raw and scaled images use different column names to prevent double scaling.
RAW_PIXELS = ModelInput("pixels", float(MAX_PIXEL))
SCALED_FEATURES = ModelInput("features")
