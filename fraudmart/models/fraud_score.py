"""A random forest that scores transactions for fraud, trained on investigators' verdicts."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.measures import DECLINED
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import with_previous
from fraudmart.paths import Location

COLUMNS = ("card_num", "amount", "oper_type", "oper_result", "terminal")

_LOG_AMOUNT = "ln(1 + greatest(double(amount), 0))"
_SECONDS_SINCE = "bigint(transaction_date - {}.transaction_date)"

# Features use only the current and earlier transactions of a card, so they exist at scoring time.
FEATURES = {
    "size": "log_amount",
    "size_over_habit": "log_amount - habit",
    "size_over_previous": "log_amount - previous_1.log_amount",
    "hour": "hour(transaction_date)",
    "is_withdrawal": "oper_type = 'WITHDRAW'",
    "is_transfer": "oper_type = 'TRANSFER'",
    "is_credit": "oper_type IN ('DEPOSIT', 'REFUND')",
    "is_declined": DECLINED,
    "previous_declined": f"previous_1.{DECLINED}",
    "second_previous_declined": f"previous_2.{DECLINED}",
    "pace": f"1 / (1 + {_SECONDS_SINCE.format('previous_1')})",
    "sustained_pace": f"1 / (1 + {_SECONDS_SINCE.format('previous_2')})",
    "same_terminal": "terminal = previous_1.terminal",
}


def with_features(transactions: DataFrame) -> DataFrame:
    """Return each transaction's id, time, day and ``FEATURES``, with null features set to 0."""
    order_cols = ["transaction_date", "transaction_id"]
    df = transactions.selectExpr(
        *order_cols,
        "transaction_day",
        "oper_type",
        "oper_result",
        "terminal",
        f"{_LOG_AMOUNT} AS log_amount",
        "coalesce(card_num, 'no card ' || transaction_id) AS card",
    )
    running_window = (
        "OVER (PARTITION BY card ORDER BY transaction_day ROWS UNBOUNDED PRECEDING)"
    )
    baselines = (
        df.groupBy("card", "transaction_day")
        .agg(F.expr("sum(log_amount) AS total"), F.expr("count(*) AS n"))
        .selectExpr(
            "card",
            "transaction_day",
            f"try_divide(sum(total) {running_window} - total, sum(n) {running_window} - n) AS habit",
        )
    )
    lag_cols = ["transaction_date", "log_amount", "oper_result", "terminal"]
    lagged = with_previous(df, ["card"], order_cols, lag_cols, depth=2)
    return skew_join(lagged, baselines, ["card", "transaction_day"]).selectExpr(
        *order_cols,
        "transaction_day",
        *(f"coalesce(float({expr}), 0F) AS {name}" for name, expr in FEATURES.items()),
    )


def train(training_df: DataFrame, model_path: Location, seed: int = 0) -> None:
    """Fit the forest on features labelled with ``is_fraud`` and save it to a new path.

    Regressing on 0/1 labels predicts the fraud rate among similar examples, which is defined even
    if all labels are the same. Labels are scarce, so bootstrapping is disabled and the trees differ
    through feature subsampling.
    """
    labelled = training_df.selectExpr(*FEATURES, "double(is_fraud) AS label")
    forest = RandomForestRegressor(
        numTrees=30, maxDepth=7, minInstancesPerNode=5, bootstrap=False, seed=seed
    )
    forest.fit(_assemble_features(labelled)).save(str(model_path))


def score(features: DataFrame, model_path: Location) -> DataFrame:
    """Predict a ``score`` between 0 and 1 for each transaction using the saved model."""
    forest = RandomForestRegressionModel.load(str(model_path))
    return forest.transform(_assemble_features(features)).selectExpr(
        "transaction_id",
        "transaction_date",
        "least(greatest(prediction, 0), 1) AS score",
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
