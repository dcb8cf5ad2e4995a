"""Jobs that watch the recommendation service; each takes ``(spark, folder)``.

They compare stored profiles with the ratings, explain what was recommended, answer past
requests again, and follow how well each published forest ages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowan.layout import DEFAULT_LAYOUT
from rowan.operators import explanations, quality, ranking
from rowan.operators import forests as fr
from rowan.operators import profile_store as ps
from rowan.operators import training_sets as ts
from rowan.operators.features import profile_parts
from rowan.operators.scoring import ForestModel, collect_forests
from rowan.plans import features as feature_jobs
from rowan.plans.recommend import RANKED_ITEMS, load_item_forests, model_id, stored_profiles
from rowan.session import materialize, run_folder
from rowan.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_AGE = 30


def audit_profile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Where stored profiles disagree with those that the ratings give, slot by slot."""
    return ps.compare_profiles(stored_profiles(Tables(spark, folder)), feature_jobs.user_profiles(spark, folder))


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Which slots of each stored profile spoke for and against the item recommended to its user."""
    t = Tables(spark, folder)
    return explanations.explain_best(stored_profiles(t), load_item_forests(t, RANKED_ITEMS))


# ---- forests at the times they were in service -----------------------------------

@dataclass(frozen=True)
class Publish:
    """One publish of an item's forest, in service from one time (in microseconds) to another."""

    item_id: int
    since: int
    until: int | None
    model: ForestModel


def load_publishes(t: Tables, items: Sequence[int]) -> list[Publish]:
    """All publishes of the items' forests, replaced ones too, each with its own label map."""
    ids = {model_id(i): i for i in items}
    own_name = F.concat_ws("@", "model_id", F.unix_micros("published_at").cast("string"))
    nodes, labels = (
        table.where(F.col("model_id").isin(list(ids))).withColumn("model_id", own_name)
        for table in (fr.parse_forest_records(t.tree_records), t.label_maps)
    )
    found = []
    for name, model in collect_forests(nodes, labels).items():
        name, since = name.split("@")
        found.append((ids[name], int(since), model))
    found.sort(key=lambda p: p[:2])
    following = [*found[1:], (None, None, None)]
    return [Publish(item, since, after if item == next_item else None, model)
            for (item, since, model), (next_item, after, _) in zip(found, following)]


def publish_table(publishes: list[Publish]) -> Column:
    """The publishes as one array value: ``item_id, since, until`` in their order."""
    rows = [F.struct(F.lit(p.item_id).cast("long").alias("item_id"), F.lit(p.since).cast("long").alias("since"),
                     F.lit(p.until).cast("long").alias("until")) for p in publishes]
    return F.array(*rows).cast("array<struct<item_id:long,since:long,until:long>>")


def in_service(publish: Column, time: Column) -> Column:
    """Whether a publish was the newest of its item at ``time``."""
    at = F.unix_micros(time)
    return (publish["since"] <= at) & (publish["until"].isNull() | (at < publish["until"]))


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """What each request would have been answered when it was made.

    Profile and forests are those current at ``requested_at``. Each stored profile is scored
    once, whatever the number of requests for it; a request then picks among the scores of the
    forests of its time. Returns ``request_id, user_id, written_at, item_id, score``, with nulls
    where the user had no profile yet or no forest was published.
    """
    t = Tables(spark, folder)
    publishes = load_publishes(t, RANKED_ITEMS)
    asked = ps.requested_users(t.score_requests)
    versions = ps.profile_versions(t.profile_writes.join(asked, "user_id", "left_semi"))
    # Here a publish takes the place of an item: its number stands in item_id.
    scored = ranking.item_scores(versions, {i: p.model for i, p in enumerate(publishes)})
    requests = quality.dedupe_requests(t.score_requests).select("request_id", "user_id", "requested_at")
    then = (F.col("requested_at") >= F.col("written_at")) & (
        F.col("replaced_at").isNull() | (F.col("requested_at") < F.col("replaced_at"))
    )
    answered = requests.join(scored.withColumnRenamed("user_id", "owner"), (F.col("user_id") == F.col("owner")) & then, "left")
    table = publish_table(publishes)
    current = F.filter("scores", lambda s: in_service(F.get(table, s["item_id"].cast("int")), F.col("requested_at")))
    by_item = F.transform(current, lambda s: F.struct(
        F.get(table, s["item_id"].cast("int"))["item_id"].alias("item_id"), s["class_index"].alias("class_index"),
        s["score"].alias("score")))
    best = F.get(ranking.ranked(by_item), 0)
    return answered.withColumn("best", best).select("request_id", "user_id", "written_at", "best.item_id", "best.score")


def profiles_at(moments: DataFrame, valid: DataFrame, viewer_status: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, at, features``: each user's profile from the ratings given before ``at``.

    ``moments`` are distinct pairs of ``user_id`` and ``at``; ``valid`` are all valid ratings.
    """
    ratings = valid.groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating"))
    following = F.lead("rated_at").over(Window.partitionBy("user_id", "item_id").orderBy("rated_at"))
    then = (F.col("rated_at") < F.col("at")) & (F.col("next").isNull() | (F.col("next") >= F.col("at")))
    latest = ratings.withColumn("next", following).join(moments, "user_id").where(then)
    # A user at one time is a user of their own.
    own = F.struct("user_id", "at")
    viewers = viewer_status.join(moments, "user_id").withColumn("user_id", own)
    profiles = profile_parts(viewers, latest.select(own.alias("user_id"), "item_id", "rating"), catalog, DEFAULT_LAYOUT)
    return profiles.select("user_id.user_id", "user_id.at", "features")


def forest_accuracy_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """How often each publish was right about new ratings, by the 30-day periods since it came out.

    A viewer's first rating of an item is compared with what the forest then in service makes
    of the ratings that the viewer had given before.
    """
    t = Tables(spark, folder)
    publishes = load_publishes(t, ts.DEFAULT_TARGETS)
    if not publishes:
        return spark.createDataFrame([], "model_id string, published_at timestamp, age int, rows long, correct long, accuracy double")
    root = run_folder(spark, "forest_ages")
    status = materialize(quality.quarantine_viewers(t.viewers, t.occupations), f"{root}/viewers")
    valid = quality.usable_ratings(t.ratings, t.catalog).join(quality.valid_viewer_ids(status), "user_id", "left_semi")
    first = ts.select_targets(valid).groupBy("user_id", "item_id").agg(
        F.min(F.struct("rated_at", (-F.col("rating")).alias("rating"))).alias("first"))
    numbered = F.transform(publish_table(publishes), lambda p, i: F.struct(i.alias("publish"), p.alias("of")))
    serving = F.filter(numbered, lambda p: (p["of"]["item_id"] == F.col("item_id")) & in_service(p["of"], F.col("first.rated_at")))
    outcomes = first.withColumn("serving", F.get(serving, 0)).where("serving is not null").select(
        "user_id", F.col("first.rated_at").alias("at"), (-F.col("first.rating")).alias("label"),
        F.col("serving.publish").cast("long").alias("item_id"),
        F.floor((F.unix_micros("first.rated_at") - F.col("serving.of.since")) / (DAYS_PER_AGE * MICROS_PER_DAY)).cast("int").alias("age"),
    )
    outcomes = materialize(outcomes, f"{root}/outcomes")
    profiles = profiles_at(outcomes.select("user_id", "at").distinct(), valid, status, t.catalog)
    scored = ranking.score_by_own_item(outcomes.join(profiles, ["user_id", "at"]),
                                       {i: p.model for i, p in enumerate(publishes)}, keep=["item_id", "age", "label"])
    counts = scored.groupBy("item_id", "age").agg(
        F.count("*").alias("rows"), F.count_if(F.col("score") == F.col("label")).alias("correct"))
    publish = F.get(publish_table(publishes), F.col("item_id").cast("int"))
    return counts.select(
        F.concat(F.lit("movie-"), publish["item_id"].cast("string")).alias("model_id"),
        F.timestamp_micros(publish["since"]).alias("published_at"), "age", "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
    )
