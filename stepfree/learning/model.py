"""A trained classifier stored as two plain tables, usable from any Parquet reader."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stepfree.sources.sinks import write_table
from stepfree.sources.tables import read_table, table_path


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier over L2-normalized TF-IDF vectors.

    A class's score is its intercept plus the dot product of its weights and the text's vector.
    ``terms`` has columns ``(term, idf, weights)``, where ``weights`` holds the non-zero
    ``(violation_name, weight)`` entries; ``classes`` has columns ``(violation_name, intercept)``.
    """

    terms: DataFrame
    classes: DataFrame
    name: str = "unsaved model"

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        terms, classes = (
            read_table(spark, model_dir, t) for t in ("model_terms", "model_classes")
        )
        return cls(terms, classes, str(model_dir))

    def save(self, model_dir: str) -> "LinearModel":
        """Overwrite the model in ``model_dir`` and return it reloaded from storage."""
        write_table(self.terms, table_path(model_dir, "model_terms"))
        write_table(self.classes.repartition(1), table_path(model_dir, "model_classes"))
        return self.load(self.terms.sparkSession, model_dir)
