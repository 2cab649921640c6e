"""Jobs over passenger records (table ``passengers``; every column text as read from a headed CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.classifiers import label_probability
from larkspur.operators.features import (
    exclude_columns_like, flag_equals, impute_mean, index_by_frequency, keyed_split_is_train, number_or_null,
)
from larkspur.operators.preparation import apply_preparation, learn_preparation
from larkspur.plans.classify import classify_table
from larkspur.session import scratch_dir
from larkspur.sources.tables import read_table

# Columns indexed by frequency, and the column flagged by an exact value.
CATEGORY_COLUMNS = ["Ticket", "Cabin", "Embarked"]
DROPPED_COLUMNS = ["Name", "Ticket", "Cabin", "Embarked"]


def read_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def passenger_class_sex_stats(spark: SparkSession, base_dir: str, pclass: float = 1.0) -> DataFrame:
    """First-class passengers by (Survived, Sex): count and mean age rounded half up."""
    p = read_passengers(spark, base_dir)
    first = p.where(F.trim(F.col("Pclass")).try_cast("double") == pclass)
    return first.groupBy("Survived", "Sex").agg(
        F.count("PassengerId").alias("passengers_cnt"),
        F.round(F.avg(F.col("Age").try_cast("double")), 0).alias("mean_age"),
    )


def passenger_survival_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate per (Pclass, Sex) over rows whose Survived is exactly '0' or '1'."""
    p = read_passengers(spark, base_dir).where(F.col("Survived").isin("0", "1"))
    return p.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Survived") == "1").alias("survived"),
    ).withColumn("survival_rate", F.col("survived") / F.col("n"))


def passenger_feature_columns(spark: SparkSession, base_dir: str,
                              parts=("Name", "PassengerId")) -> DataFrame:
    """All rows with the columns whose names contain any of ``parts`` left out."""
    return exclude_columns_like(read_passengers(spark, base_dir), parts)


def prepare_passenger_features(p: DataFrame) -> DataFrame:
    """Flag sex, index three categories by frequency, cast to doubles and mean-impute the features.

    ``sex`` (1 for exactly 'male') replaces ``Sex``; Ticket, Cabin and Embarked become
    ``<col>_encode`` (null gets the number of distinct values); the name and raw categories
    are dropped; Survived is cast but not imputed; every other column is imputed into
    ``<col>_imputed``.
    """
    flagged = p.select(*[flag_equals(F.col("Sex"), "male").alias("sex") if c == "Sex" else F.col(c)
                         for c in p.columns])
    encoded = index_by_frequency(flagged, CATEGORY_COLUMNS).drop(*DROPPED_COLUMNS)
    numeric = [c for c in encoded.columns if c != "PassengerId"]
    # written once, so the joins behind the indexes don't run again for the means
    path = scratch_dir(p.sparkSession, "passenger-numbers")
    encoded.withColumns({c: number_or_null(F.col(c)) for c in numeric}).write.parquet(path)
    features = [c for c in numeric if c != "Survived"]
    return impute_mean(p.sparkSession.read.parquet(path), features)


def passenger_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_passenger_features(read_passengers(spark, base_dir))


def passenger_new_features(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Features of the passengers whose survival is unknown, prepared as learned from all others.

    The indexes and means are saved under ``path`` (a fresh folder under the checkpoint folder
    when not given) and read back, as a job that scores new passengers later would do.
    """
    people = read_passengers(spark, base_dir).withColumn("sex", flag_equals(F.col("Sex"), "male"))
    is_known = F.coalesce(F.col("Survived").isin("0", "1"), F.lit(False))
    numbers = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
    path = path or scratch_dir(spark, "passenger-preparation")
    learn_preparation(people.where(is_known), CATEGORY_COLUMNS, numbers, path)
    new = apply_preparation(people.where(~is_known), CATEGORY_COLUMNS, numbers, path)
    names = {c: f"{c}_encode_imputed" for c in CATEGORY_COLUMNS}
    return new.select("PassengerId", *(F.col(c).cast("double").alias(names.get(c, f"{c}_imputed")) for c in
                                       ["Pclass", "sex", "Age", "SibSp", "Parch", "Fare", *CATEGORY_COLUMNS]))


def passenger_survival_predictions(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The chance of survival of every passenger, by a forest that learns from 80 % of those whose fate is known."""
    people = read_passengers(spark, base_dir)
    known = people.select("PassengerId", F.when(F.col("Survived").isin("0", "1"), F.col("Survived").cast("double")).alias("survived"))
    numbers = prepare_passenger_features(people).drop("Survived")
    features = [c for c in numbers.columns if c != "PassengerId"]
    # rows in a fixed order, as a forest's samples depend on it
    table = (numbers.join(known, "PassengerId").repartition(spark.sparkContext.defaultParallelism, "PassengerId")
             .sortWithinPartitions("PassengerId"))
    model = classify_table(table, features, "survived", "PassengerId", "rf", seed=seed).model
    side = F.when(keyed_split_is_train(F.col("PassengerId"), seed=seed), "train").otherwise("test")
    return (model.transform(table).withColumn("probability", label_probability())
            .select("PassengerId", F.when(F.col("survived").isNull(), "unlabelled").otherwise(side).alias("split"), "survived",
                    (F.col("probability") > 0.5).cast("double").alias("prediction"), "probability"))


PASSENGER_CLASS_SEX_STATS_SQL = """
SELECT Survived, Sex, count(PassengerId) AS passengers_cnt,
       CAST(round(avg(TRY_CAST(Age AS DOUBLE)), 0) AS DOUBLE) AS mean_age
FROM passengers WHERE TRY_CAST(trim(Pclass) AS DOUBLE) = 1
GROUP BY Survived, Sex
"""

PASSENGER_SURVIVAL_RATES_SQL = """
SELECT Pclass, Sex, count(*) AS n, count(*) FILTER (WHERE Survived = '1') AS survived,
       CAST(count(*) FILTER (WHERE Survived = '1') AS DOUBLE) / count(*) AS survival_rate
FROM passengers WHERE Survived IN ('0', '1')
GROUP BY Pclass, Sex
"""

PASSENGER_FEATURE_COLUMNS_SQL = """
SELECT Survived, Pclass, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM passengers
"""

_ENCODE = """
, {c}_rank AS (
  SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS i
  FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}
)"""

_NUM = ("CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) OR isinf(TRY_CAST({c} AS DOUBLE)) "
        "THEN TRY_CAST({c} AS DOUBLE) END")

PASSENGER_FEATURES_SQL = "WITH base AS (SELECT 1 AS one)" + "".join(
    _ENCODE.format(c=c) for c in CATEGORY_COLUMNS) + """
, cast_rows AS (
  SELECT p.PassengerId, TRY_CAST(p.Survived AS DOUBLE) AS Survived,
         """ + _NUM.format(c="p.Pclass") + """ AS Pclass,
         CASE WHEN p.Sex = 'male' THEN 1.0 ELSE 0.0 END AS sex,
         """ + _NUM.format(c="p.Age") + """ AS Age,
         """ + _NUM.format(c="p.SibSp") + """ AS SibSp,
         """ + _NUM.format(c="p.Parch") + """ AS Parch,
         """ + _NUM.format(c="p.Fare") + """ AS Fare,
         CAST(coalesce(t.i, (SELECT count(*) FROM Ticket_rank)) AS DOUBLE) AS Ticket_encode,
         CAST(coalesce(c.i, (SELECT count(*) FROM Cabin_rank)) AS DOUBLE) AS Cabin_encode,
         CAST(coalesce(e.i, (SELECT count(*) FROM Embarked_rank)) AS DOUBLE) AS Embarked_encode
  FROM passengers p
  LEFT JOIN Ticket_rank t ON t.v = p.Ticket
  LEFT JOIN Cabin_rank c ON c.v = p.Cabin
  LEFT JOIN Embarked_rank e ON e.v = p.Embarked
)
SELECT PassengerId, Survived,
""" + ",\n".join(f"       coalesce({c}, (SELECT avg({c}) FROM cast_rows)) AS {c}_imputed"
                 for c in ["Pclass", "sex", "Age", "SibSp", "Parch", "Fare",
                           "Ticket_encode", "Cabin_encode", "Embarked_encode"]) + """
FROM cast_rows
"""

_KNOWN = "(SELECT * FROM passengers WHERE Survived IN ('0', '1'))"
PASSENGER_NEW_FEATURES_SQL = "WITH base AS (SELECT 1 AS one)" + "".join(
    _ENCODE.format(c=c).replace("FROM passengers", f"FROM {_KNOWN}") for c in CATEGORY_COLUMNS) + "\nSELECT p.PassengerId,\n" + ",\n".join(
    [f"coalesce({_NUM.format(c='p.Pclass')}, (SELECT avg({_NUM.format(c='Pclass')}) FROM {_KNOWN})) AS Pclass_imputed",
     "CASE WHEN p.Sex = 'male' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS sex_imputed"]
    + [f"coalesce({_NUM.format(c='p.' + c)}, (SELECT avg({_NUM.format(c=c)}) FROM {_KNOWN})) AS {c}_imputed" for c in ("Age", "SibSp", "Parch", "Fare")]
    + [f"CAST(coalesce({c}_rank.i, (SELECT count(*) FROM {c}_rank)) AS DOUBLE) AS {c}_encode_imputed" for c in CATEGORY_COLUMNS]
) + "\nFROM passengers p" + "".join(f" LEFT JOIN {c}_rank ON {c}_rank.v = p.{c}" for c in CATEGORY_COLUMNS) + """
WHERE p.Survived IS NULL OR p.Survived NOT IN ('0', '1')
"""
