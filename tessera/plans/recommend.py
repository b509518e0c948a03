"""Recommendations: learn users' tastes from their ratings.

Ratings are explained by the mean, a bias of each user and item, and latent
factors, which alternating least squares fits to what the biases leave.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.merge import latest_per_key
from tessera.operators.profile import rank_rows
from tessera.plans.landing import parse_ratings
from tessera.plans.ratings import latest_ratings
from tessera.session import materialize
from tessera.sources.landing import TAB, LandingSource, read_lines

TASTES = LandingSource("tastes", "taste_lines", TAB)
DAMPING = 5.0  # ratings at the mean that every bias starts from
USERS_PER_BLOCK = 1000
ITEMS_PER_BLOCK = 4000


def kept_ratings(lines: DataFrame) -> DataFrame:
    """Each user's latest rating of each item, of those from 1 to 5."""
    return latest_ratings(parse_ratings(lines).table.where("rating between 1 and 5"))


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(learned, held out): the latest rated item of each user with two or more is held out."""
    last = latest_per_key(ratings, ["user_id"], ["rated_at", "item_id"], ["rating"])
    several = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = last.join(several, "user_id", "left_semi").select("user_id", "item_id", "rating")
    return ratings.join(held, ["user_id", "item_id"], "left_anti"), held


@dataclass
class Tastes:
    """A fitted model: users (user_id, user, user_bias, p) and items (item_id, item, item_bias, q).

    `user` and `item` number them in the order of their ids, from 1.
    """
    mean: float
    users: DataFrame
    items: DataFrame


def learn_tastes(ratings: DataFrame, rank: int = 4, reg: float = 0.1, rounds: int = 12, seed: int = 42) -> Tastes:
    """Fit the model to ratings (user_id, item_id, rating), one for each pair."""
    ratings = materialize(ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")))
    mean = ratings.agg(F.avg("rating")).first()[0] or 3.0
    items = ratings.groupBy("item_id").agg((F.sum(F.col("rating") - mean) / (F.count("*") + DAMPING)).alias("item_bias"))
    items = materialize(rank_rows(items, [F.asc("item_id")], name="item"))
    rest = ratings.join(items, "item_id").withColumn("rest", F.col("rating") - mean - F.col("item_bias"))
    users = rest.groupBy("user_id").agg((F.sum("rest") / (F.count("*") + DAMPING)).alias("user_bias"))
    users = materialize(rank_rows(users, [F.asc("user_id")], name="user"))
    known = materialize(rest.join(users, "user_id").select("user", "item", (F.col("rest") - F.col("user_bias")).alias("rest")))
    if known.isEmpty():
        none = F.array_repeat(F.lit(0.0), rank)
        return Tastes(mean, users.withColumn("p", none), items.withColumn("q", none))
    model = ALS(userCol="user", itemCol="item", ratingCol="rest", rank=rank, regParam=reg, maxIter=rounds, seed=seed).fit(known)

    def factors(of: DataFrame, key: str, name: str) -> DataFrame:
        return of.select(F.col("id").alias(key), F.col("features").cast("array<double>").alias(name))

    return Tastes(mean, materialize(users.join(factors(model.userFactors, "user", "p"), "user")),
                  materialize(items.join(factors(model.itemFactors, "item", "q"), "item")))


def predict(tastes: Tastes, wanted: DataFrame) -> DataFrame:
    """`wanted` (user_id, item_id, ...) with the predicted rating, from 1 to 5.

    An unknown user or item is predicted from what is known of the other.
    """
    asked = wanted.join(tastes.users, "user_id", "left").join(tastes.items, "item_id", "left")
    taste = F.aggregate(F.zip_with("p", "q", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    total = tastes.mean + sum((F.coalesce(part, F.lit(0.0)) for part in (F.col("item_bias"), F.col("user_bias"), taste)), F.lit(0.0))
    return asked.select(*wanted.columns, F.greatest(F.lit(1.0), F.least(F.lit(5.0), total)).alias("predicted"))


def _best_of_block(mean: float, n: int):
    """The best unrated items of one block, for each user of one block."""
    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "predicted": []})
        items = items.sort_values("item")
        scores = (mean + users["user_bias"].to_numpy()[:, None] + items["item_bias"].to_numpy()
                  + np.stack(users["p"].tolist()) @ np.stack(items["q"].tolist()).T)
        for row, rated in enumerate(users["rated"]):
            if rated is not None:
                scores[row, np.searchsorted(items["item"], rated)] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        values = np.take_along_axis(scores, best, axis=1).ravel()
        out = pd.DataFrame({"user_id": np.repeat(users["user_id"].to_numpy(), best.shape[1]),
                            "item_id": items["item_id"].to_numpy()[best.ravel()], "predicted": values})
        return out[np.isfinite(values)]
    return run


def recommend(tastes: Tastes, ratings: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, item_id, predicted): the `n` items without a rating of the user that they'd rate highest.

    Users and items are scored block by block, and each pair of blocks sends
    on only its best `n` items for each user. Predictions are not cut off at 5,
    so that the best items stay apart; ties go to the smaller item_id.
    """
    def block(column: str, rows: int) -> Column:
        return F.floor((F.col(column) - 1) / rows).cast("int")

    def blocks(of: DataFrame, rows: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(0, of.count() - 1) // rows)))

    rated = (ratings.join(tastes.users.select("user_id", "user"), "user_id").join(tastes.items.select("item_id", "item"), "item_id")
             .groupBy("user", block("item", ITEMS_PER_BLOCK).alias("item_block")).agg(F.collect_list("item").alias("rated")))
    users = (tastes.users.select("*", block("user", USERS_PER_BLOCK).alias("user_block"), blocks(tastes.items, ITEMS_PER_BLOCK).alias("item_block"))
             .join(rated, ["user", "item_block"], "left"))
    items = tastes.items.select("*", block("item", ITEMS_PER_BLOCK).alias("item_block"), blocks(tastes.users, USERS_PER_BLOCK).alias("user_block"))
    best = users.groupBy("user_block", "item_block").cogroup(items.groupBy("user_block", "item_block")).applyInPandas(
        _best_of_block(tastes.mean, n), "user_id string, item_id string, predicted double")
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.asc("item_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "item_id", "predicted")


def predict_held_out_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rated item with its rating, predicted from all other ratings."""
    learned, held = hold_out_latest(materialize(kept_ratings(read_lines(spark, data_dir, TASTES))))
    return predict(learn_tastes(learned), held)


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the ten items they haven't rated and would probably rate highest."""
    ratings = materialize(kept_ratings(read_lines(spark, data_dir, TASTES)))
    return recommend(learn_tastes(ratings), ratings)
