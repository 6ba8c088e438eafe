"""Ticket routing: predict a ticket's service from its text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ("title", "description")

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_WORD_HASH_BUCKETS = 2**14
# Match runs of Unicode letters. Digits are mostly ticket references and timestamps in pasted logs.
_WORD = r"\p{L}+"


def train_router(issues: DataFrame, model_path: str) -> bool:
    """Train naive Bayes on valid tickets and save it to ``model_path``, which must not exist.

    Return False if there are no tickets. Term frequencies are binary, so repeated words in a
    pasted log cannot outweigh the complaint itself.
    """
    label_indexer = StringIndexer(inputCol="service", outputCol="label").fit(issues)
    if not label_indexer.labels:
        return False
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=_WORD, gaps=False),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_service",
            labels=label_indexer.labels,
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(_with_text(issues))).save(
        model_path
    )
    return True


def route_tickets(tickets: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_service`` to rows with a title and a description, using a saved model."""
    predictions = PipelineModel.load(model_path).transform(_with_text(tickets))
    return predictions.select(*tickets.columns, "predicted_service")


def _with_text(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("text", F.concat_ws(" ", *TEXT_COLUMNS))
