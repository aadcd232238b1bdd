"""Score posts and comments in incoming messages with a saved sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_prepend, coalesce, posexplode

from threadflow.functions.text import strip_links
from threadflow.models.sentiment import SentimentModel
from threadflow.plans.layers import to_bronze, to_silver
from threadflow.plans.sightings import drop_redeliveries
from threadflow.schemas import (
    DOUBLE,
    INT,
    LOG_POSITION_SCHEMA,
    LOG_POSITION_COLUMNS,
    STRING,
    build_schema,
)
from threadflow.streaming.views import StreamingView


class PredictedSentiment(StreamingView):
    """Predict sentiment for each text in a message: the post body (ordinal 0) and comments (1+)."""

    schema = build_schema(
        LOG_POSITION_SCHEMA,
        ordinal=INT,
        body=STRING,
        predicted=STRING,
        confidence=DOUBLE,
    )
    key = (*LOG_POSITION_COLUMNS, "ordinal")

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self.model = SentimentModel.load(spark, model_dir)

    def update(self, batch: DataFrame, label: str) -> None:
        bodies = array_prepend(
            coalesce("comments.body", array()), strip_links("post_body")
        )
        texts_df = (
            to_silver(to_bronze(drop_redeliveries(batch)))
            .select(*LOG_POSITION_COLUMNS, posexplode(bodies).alias("ordinal", "body"))
            .filter("body IS NOT NULL")
        )
        self.result.upsert(self.model.predict(texts_df), label)
