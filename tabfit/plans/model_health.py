"""Is a price model still right, and what does it rest on? Shifts of the price level, the weight of each feature, and text columns as further features."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabfit.operators.moments import Moments, grouped_moments
from tabfit.operators.segments import best_periods
from tabfit.plans.features import KEY, feature_model_rows, features_table, model_split, with_split
from tabfit.plans.listings import clean_listings, model_predicate
from tabfit.plans.preset import FEATURES, LABEL, MODEL_COLUMNS, SPLIT_SEED
from tabfit.plans.scrapes import newest_rows
from tabfit.sources.tables import read_table
from tabfit.sources.workspace import work_path

# --- shifts of the price level ----------------------------------------------------------------------


def level_shifts(rows: DataFrame) -> DataFrame:
    """Periods of steady price level in each city, for like listings: ``city, first_date, last_date, rows, level``.

    Prices are first adjusted for the features, by least squares over all rows. Each city's dates are then cut into the periods that fit its
    adjusted prices best, where every further period must pay for itself: twice the city's variance times the logarithm of its rows. What leaves the rows
    is one count and two sums per city and date.
    """
    by_city = grouped_moments(rows, LABEL, FEATURES, ["city"])
    whole = sum(list(by_city.values())[1:], next(iter(by_city.values()))) if by_city else None
    mean = float(whole.centre[-1] + whole.sums[0, -1] / whole.rows) if whole else 0.0
    gap = F.col(LABEL) - whole.fit().value(FEATURES) if whole else F.lit(0.0)
    dates = rows.select("city", "snapshot_date", gap.alias("gap")).groupBy("city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("gap").alias("total"), F.sum(F.col("gap") * F.col("gap")).alias("squares"))

    def cut(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("snapshot_date", ignore_index=True)
        n, total, squares = (city[c].to_numpy(float) for c in ("rows", "total", "squares"))
        variance = max(squares.sum() / n.sum() - (total.sum() / n.sum()) ** 2, 0.0)
        starts = best_periods(n, total, squares, 2 * variance * log(n.sum()))
        ends = [*starts[1:], len(city)]
        return pd.DataFrame({"city": city["city"][0], "first_date": city["snapshot_date"][starts].to_list(), "last_date": [city["snapshot_date"][j - 1] for j in ends],
                             "rows": [int(n[i:j].sum()) for i, j in zip(starts, ends)], "level": [mean + total[i:j].sum() / n[i:j].sum() for i, j in zip(starts, ends)]})

    return dates.groupBy("city").applyInPandas(cut, "city string, first_date date, last_date date, rows long, level double")


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which months did a city's price level shift?"""
    return level_shifts(feature_model_rows(features_table(spark, tables_dir)))


# --- weight of each feature -------------------------------------------------------------------------

#: Hexadecimal digits of the hash that part the rows of a feature into buckets, each sorted on its own.
BUCKET_DIGITS = 3


def next_values(cells: DataFrame) -> DataFrame:
    """Add ``shuffled``: within each feature, every cell gets the value of the next one in the order of a hash, and the last one that of the first.

    ``cells`` has ``feature``, ``hash`` (hexadecimal text) and ``x``. Hashes spread evenly, so buckets of their first digits stay small parts of the rows, and only
    the first value of each bucket is passed on to the bucket before it. There is no global sort, and the result does not depend on the partitioning.
    """
    cells = cells.withColumn("bucket", F.substring("hash", 1, BUCKET_DIGITS))
    firsts = cells.groupBy("feature", "bucket").agg(F.min_by("x", "hash").alias("first_x"))
    in_turn = Window.partitionBy("feature").orderBy("bucket")
    whole = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("feature", "bucket", F.coalesce(F.lead("first_x").over(in_turn), F.first("first_x").over(whole)).alias("after"))
    in_bucket = F.lead("x").over(Window.partitionBy("feature", "bucket").orderBy("hash"))
    return cells.withColumn("next_x", in_bucket).join(following, ["feature", "bucket"]).withColumn("shuffled", F.coalesce("next_x", "after")).drop("bucket", "next_x", "after")


def shuffled_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """R² of a least-squares price model on the test rows, and again with the values of one feature shuffled: ``feature, r2, shuffled_r2``.

    The model is fitted once. Shuffling changes a prediction by the feature's slope times the change of its value, so no row is predicted twice.
    """
    moments = grouped_moments(train.withColumn("__all", F.lit(0)), LABEL, FEATURES, ["__all"])
    if not moments or test.isEmpty():
        return train.where("false").selectExpr("'' AS feature", "0D AS r2", "0D AS shuffled_r2")
    fit = moments[(0,)].fit()
    error = F.col(LABEL) - fit.value(FEATURES)
    cell = lambda c, w: F.struct(F.lit(c).alias("feature"), F.md5(F.concat(F.lit(f"shuffle:{SPLIT_SEED}:{c}:"), F.col(KEY).cast("string"))).alias("hash"), F.col(c).cast("double").alias("x"), F.lit(float(w)).alias("slope"))
    cells = test.select(F.explode(F.array(*[cell(c, w) for c, w in zip(FEATURES, fit.slopes)])).alias("cell"), F.col(LABEL).alias("label"), error.alias("error")).select("cell.*", "label", "error")
    changed = F.col("error") + F.col("slope") * (F.col("x") - F.col("shuffled"))
    score = lambda e: F.lit(1.0) - F.try_divide(F.avg(e * e), F.when(F.var_pop("label") > 0, F.var_pop("label")))
    return next_values(cells).groupBy("feature").agg(score(F.col("error")).alias("r2"), score(changed).alias("shuffled_r2"))


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much does the price model lose when the values of one feature are shuffled?"""
    return shuffled_scores(*model_split(spark, tables_dir))


# --- what amenities go with ------------------------------------------------------------------------


def amenity_premiums(scrapes: DataFrame) -> DataFrame:
    """For each amenity: ``listings`` that have it, and by how much more their price exceeds what a like listing costs than that of the others (``premium``).

    Listings count once, by their newest row. What a like listing costs comes from least squares over all of them. A listing whose amenities are no
    list is left out of everything; one with an empty list stays, and a name repeated in a list counts once. An amenity that every listing has has no premium.
    """
    clean = clean_listings(newest_rows(scrapes, [*MODEL_COLUMNS, "amenities"]))
    names = F.from_json("amenities", "array<string>", {"mode": "PERMISSIVE"})
    listings = clean.where(model_predicate(clean)).select(*MODEL_COLUMNS, F.when(F.ltrim("amenities").startswith("["), names).alias("names"))
    path = work_path(scrapes.sparkSession, "tables", "amenities", unique=True)
    listings.where("names is not null").write.parquet(path)
    listings = scrapes.sparkSession.read.schema(listings.schema).parquet(path)
    moments = grouped_moments(listings.withColumn("__all", F.lit(0)), LABEL, FEATURES, ["__all"])
    gap = F.col(LABEL) - moments[(0,)].fit().value(FEATURES) if moments else F.lit(0.0)
    known = listings.select(gap.alias("gap"), F.array_distinct("names").alias("names"))
    rows, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("gap"), F.lit(0.0))).first()
    having = known.select("gap", F.explode("names").alias("amenity")).where("amenity is not null").groupBy("amenity").agg(F.count(F.lit(1)).alias("listings"), F.avg("gap").alias("with_it"))
    others = F.lit(rows) - F.col("listings")
    without = F.try_divide(F.lit(total) - F.col("with_it") * F.col("listings"), F.when(others > 0, others))
    return having.select("amenity", "listings", (F.col("with_it") - without).alias("premium"))


def amenity_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which amenities go with higher prices among like listings?"""
    return amenity_premiums(read_table(spark, tables_dir, "listing_scrapes"))


# --- text columns as features -----------------------------------------------------------------------

def with_levels(groups: dict[tuple, Moments], levels: list[tuple[int, str]]) -> Moments:
    """Moments of the union of ``groups`` with one more 0-or-1 feature per level: a place in the groups' keys and the text that stands there."""
    parts = list(groups.items())
    plain = sum(m.sums for _, m in parts)
    size, extra = len(plain), len(levels)
    sums, old = np.zeros((size + extra, size + extra)), [*range(size - 1), size + extra - 1]
    sums[np.ix_(old, old)] = plain
    for i, (place, text) in enumerate(levels, size - 1):
        held = [(key, m.sums) for key, m in parts if key[place] == text]
        sums[i, old] = sums[old, i] = sum((m[0] for _, m in held), np.zeros(size))
        for j, (other, its_text) in enumerate(levels, size - 1):
            sums[i, j] = sum(m[0, 0] for key, m in held if key[other] == its_text)
    centre = parts[0][1].centre
    return Moments(sums, np.concatenate([centre[:-1], np.zeros(extra), centre[-1:]]))


def compare_formulas(rows: DataFrame, columns: tuple[str, ...] = ("room_type", "city")) -> list[tuple]:
    """Scores of the price model on the features alone, and with the text ``columns`` added one after another.

    Each text is a feature of its own. Test rows with a text that no training row has are left out of every score. ``rows`` has ``split``. One pass gives the moments of
    each combination of texts, and all fits and scores follow from these.
    """
    moments = grouped_moments(rows, LABEL, FEATURES, ["split", *columns])
    train, test = ({key[1:]: m for key, m in moments.items() if key[0] == name} for name in ("train", "test"))
    known = [{key[i] for key in train} for i in range(len(columns))]
    test = {key: m for key, m in test.items() if all(text in seen for text, seen in zip(key, known))}
    scores = []
    for used in range(len(columns) + 1) if train else ():
        levels = [(i, text) for i in range(used) for text in sorted(known[i], key=str)]
        fitted = with_levels(train, levels)
        fit = fitted.fit()
        score = with_levels(test, levels).score(fit) if test else {"rows": 0, "r2": None, "rmse": None}
        scores.append((" + ".join(["numbers", *columns[:used]]), fitted.score(fit)["r2"], score["rows"], score["r2"], score["rmse"]))
    return scores


def price_formula_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do room type and city improve the price model?"""
    scores = compare_formulas(with_split(feature_model_rows(features_table(spark, tables_dir))))
    return spark.createDataFrame(scores, "formula string, train_r2 double, test_rows long, test_r2 double, test_rmse double")
