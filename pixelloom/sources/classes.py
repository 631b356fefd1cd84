"""Default class name lookup table for datasets that lack one, such as shard files."""

from pyspark.sql import DataFrame, SparkSession

from pixelloom.schemas import CLASS_NAMES_SCHEMA
from pixelloom.sources.tables import small_table

# Standard Fashion-MNIST class names for labels 0 to 9.
CLOTHING_CLASSES = (
    "T-shirt/top",
    "Trouser",
    "Pullover",
    "Dress",
    "Coat",
    "Sandal",
    "Shirt",
    "Sneaker",
    "Bag",
    "Ankle boot",
)


def default_class_names(spark: SparkSession) -> DataFrame:
    return small_table(spark, enumerate(CLOTHING_CLASSES), CLASS_NAMES_SCHEMA)
