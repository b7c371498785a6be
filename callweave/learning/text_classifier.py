"""A naive Bayes text classifier that uses feature hashing.

Training takes one pass, in which each task aggregates its texts into one fixed-size vector per class,
so no tokens or vocabulary are shuffled. Tokens keep their punctuation, since a question mark is a
strong signal of speaker type.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
)

_NUM_FEATURES = 2**16
# On the same scale as the sample weights, which can be well below one.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. Scoring ignores class priors to avoid a bias against rare classes."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, classes: list[str]) -> "TextClassifier":
        """Train on the ``text``, ``label`` and ``weight`` columns; ``classes`` lists the distinct labels."""
        stages = [
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=_SMOOTHING, weightCol="weight", probabilityCol=""),
            IndexToString(
                inputCol="prediction", outputCol="predicted_label", labels=classes
            ),
        ]
        label_index = array_position(lit(classes), col("label")) - 1
        return cls(
            Pipeline(stages=stages).fit(
                train_df.withColumn("label", label_index.cast("double"))
            )
        )

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model as a Spark ML pipeline."""
        self.pipeline.save(path)

    @property
    def classes(self) -> list[str]:
        """The class labels, in the same order as the ``evidence`` array."""
        return self.pipeline.stages[-1].getLabels()

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Add ``evidence``, the per-class log-likelihood of ``text``, which can be summed across texts."""
        log_priors = self.pipeline.stages[-2].pi.toArray().tolist()
        scored = self.pipeline.transform(df).withColumn(
            "scores", vector_to_array("rawPrediction")
        )
        log_likelihoods = array(
            *(
                col("scores")[index] - log_prior
                for index, log_prior in enumerate(log_priors)
            )
        )
        return scored.select(*df.columns, log_likelihoods.alias("evidence"))

    def best_class(self, log_likelihoods: Column) -> Column:
        """Return the label with the highest log-likelihood."""
        best_position = array_position(log_likelihoods, array_max(log_likelihoods))
        return element_at(lit(self.classes), best_position.cast("int"))


def get_distinct_labels(df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of ``label``, which must have low cardinality."""
    return sorted(row.label for row in df.select("label").distinct().collect())


def accuracy_report(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return the ``accuracy`` per actual label, plus an overall row with a null label."""
    is_correct = (col(label_column) == col(prediction_column)).cast("double")
    return predictions.rollup(label_column).agg(
        count("*").alias("held_out"), avg(is_correct).alias("accuracy")
    )
