"""User segmentation by share of save, add-to-cart and purchase actions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from tillstream.functions.fields import all_not_null
from tillstream.plans.traffic import BUY, CART, SAVE, VIEW, has_behavior
from tillstream.session import checkpoint_dataframe
from tillstream.sources.feeds import USER_BEHAVIOR

_SHARE_ACTIONS = {"fav_share": SAVE, "cart_share": CART, "buy_share": BUY}

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3


def segment_users(behavior: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's save, cart and purchase shares and the k-means ``segment`` for them.

    Users with identical shares are collapsed into one weighted point, which greatly reduces the
    number of points to cluster.
    """
    shares = (
        avg(has_behavior(action).cast("int")).alias(name)
        for name, action in _SHARE_ACTIONS.items()
    )
    actions = behavior.filter(
        all_not_null("user_id") & has_behavior(VIEW, SAVE, CART, BUY)
    )
    users = checkpoint_dataframe(actions.groupBy("user_id").agg(*shares))
    assembler = VectorAssembler(inputCols=list(_SHARE_ACTIONS), outputCol="features")
    points = checkpoint_dataframe(
        assembler.transform(users.groupBy(*_SHARE_ACTIONS).count())
    )
    if points.count() < 2:
        return users.withColumn("segment", lit(0))

    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        initSteps=num_segments,
    )
    models = (kmeans.fit(points, {kmeans.seed: seed}) for seed in range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(users)).drop("features")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their shares of save, cart and purchase actions."""
    return segment_users(USER_BEHAVIOR.read(spark, data_dir))
